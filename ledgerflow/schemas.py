"""Record layouts of the delivered extracts and of the student feed.

Every layout binds fields by position; names and types are fixed here and are
never inferred from data, since codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Tax receipt collection layout (table tp_taxreceipt_collect), in file order.
RECEIPT_FIELDS = [
    "s_bookorgcode", "s_payeetrecode", "s_taxorgcode", "s_bdgsbtcode", "s_bdglevel",
    "s_bdgkind", "s_taxtype", "s_taxitemcode", "s_biztype", "s_entcode", "s_enttype",
    "f_amt", "d_acct", "i_ofmonth", "s_trimflag",
]
RECEIPT_TABLE = "tp_taxreceipt_collect"

# Manual tax voucher layout (table HTV_HANDBOOK_DETAIL): field name and type, in file order.
VOUCHER_FIELDS = [
    ("I_VOUSRLNO", "bigint"), ("I_GRPSEQNO", "bigint"), ("S_BOOKORGDE", "string"),
    ("D_ACCEPT", "string"), ("S_TRASRLNO", "string"), ("D_ACCT", "string"),
    ("I_PARTNO", "int"), ("S_VOUNO", "string"), ("D_VOUCHER", "string"),
    ("S_PAYERORGDE", "string"), ("S_PAYERACCT", "string"), ("S_PAYEROPNBNKNO", "string"),
    ("D_LIMIT", "string"), ("S_ETPTYPE", "string"), ("C_TAXTYPE", "string"),
    ("S_TAXITEMDE", "string"), ("I_TAXNUM", "int"), ("F_TAXAMT", "double"),
    ("F_TAXRATE", "double"), ("F_PAYTAXAMT", "double"), ("F_DEDUCTAMT", "double"),
    ("F_PAYEDTAXAMT", "double"), ("C_HANDBOOKKIND", "string"), ("S_PAYEETREDE", "string"),
    ("S_AIMTREDE", "string"), ("S_TAXORGDE", "string"), ("S_BDGSBTDE", "string"),
    ("C_BDGLEVEL", "string"), ("C_BDGKIND", "string"), ("F_AMT", "double"),
    ("S_ASTFLAG", "string"), ("S_BIZTYPE", "string"), ("S_TRASTATE", "string"),
    ("I_OFMONTH", "int"), ("C_TRIMFLAG", "string"), ("S_BRIEF", "string"),
    ("I_CHGNUM", "int"), ("S_STATEDEALDE", "string"), ("S_INPUTERID", "string"),
    ("S_CHECKERID", "string"), ("S_MAINCHECKERID", "string"), ("TS_SYSUP", "string"),
]
VOUCHER_TABLE = "HTV_HANDBOOK_DETAIL"

# Enterprise listing layout (table td_entinfo).
ENTERPRISE_FIELDS = ["s_entcode", "s_entname", "s_enttype", "s_taxorgcode", "d_update"]
ENTERPRISE_TABLE = "td_entinfo"

# Enterprise bank account layout (table tp_entacctinfo).
ACCOUNT_FIELDS = ["s_entcode", "s_acct", "s_bankno", "f_balance", "d_open"]
ACCOUNT_TABLE = "tp_entacctinfo"

# Student record carried by the message feed and stored in the database table student.
STUDENT_FIELDS = [("id", "bigint"), ("name", "string"), ("gender", "string"), ("age", "bigint")]
STUDENT_TABLE = "student"
STUDENT_TOPICS = "student-feed,student-feed-retry"

STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.LongType()),
])

# One physical line of a delivered extract file.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("file_time", T.TimestampType(), False),
])

# A message as delivered by the broker (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def string_layout(names: list[str]) -> list[tuple[str, str]]:
    """A layout of all-string fields."""
    return [(n, "string") for n in names]
