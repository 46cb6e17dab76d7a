"""Table operators: parsing, typing, quarantine, versions, sketches and graphs."""
