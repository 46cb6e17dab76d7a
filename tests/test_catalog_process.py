"""A table loaded by one process is read back by name from another, through a persistent catalog."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

LOAD = """
import sys
sys.path.insert(0, {root!r})
from ledgerflow.session import build_session
from ledgerflow.plans.loads import load_receipts
from ledgerflow.sources.extracts import read_table
spark = build_session("load", master="local[2]", catalog_dir={catalog!r})
spark.sql("CREATE DATABASE IF NOT EXISTS ledger")
lines = read_table(spark, {base!r}, "receipt_lines")
print("LOADED", load_receipts(spark, lines, "ledger", on_bad="quarantine").count())
"""

READ = """
import sys
sys.path.insert(0, {root!r})
from ledgerflow.session import build_session
from ledgerflow.sinks.catalog import readback
spark = build_session("read", master="local[2]", catalog_dir={catalog!r})
df = readback(spark, "ledger.tp_taxreceipt_collect", show=True)
print("READ", df.count(), len(df.columns))
"""


def _run(code: str) -> str:
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600, check=True)
    return out.stdout


def test_readback_from_a_second_process(data_root):
    catalog = tempfile.mkdtemp(prefix="catalog-")
    base = os.path.join(data_root, "sf0.001")
    loaded = _run(LOAD.format(root=ROOT, catalog=catalog, base=base))
    read = _run(READ.format(root=ROOT, catalog=catalog))
    n = int(loaded.split("LOADED")[1].split()[0])
    assert f"READ {n} 15" in read
    assert "only showing top 20 rows" in read


def test_command_line_loads_and_shows_by_name(data_root):
    where = tempfile.mkdtemp(prefix="catalog-")

    def run(*args: str) -> str:
        return subprocess.run([sys.executable, "-m", "ledgerflow", *args, "--catalog", where], cwd=ROOT,
                              capture_output=True, text=True, timeout=600, check=True).stdout
    run("load", os.path.join(data_root, "sf0.001"), "ledger")
    assert "s_entname" in run("show", "ledger.td_entinfo")
