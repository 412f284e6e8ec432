"""The command line lists the catalog and runs an analysis."""

import os

from gleaner.__main__ import main


def test_load_command(spark, scratch, capsys):
    import uuid

    from gleaner.sources.csv import write_csv

    from .fixture import fixture_tables

    uploads = os.path.join(scratch, f"uploads-{uuid.uuid4().hex}")
    t = fixture_tables(spark)
    names = {"providers": "providers_data.csv", "receivers": "receivers_data.csv"}
    for table, name in names.items():
        df = t.get(table)
        write_csv(df.select(*[df[c].cast("string") for c in df.columns]), f"{uploads}/{name}")
    tables = os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    assert main(["load", tables, uploads]) == 0
    out = capsys.readouterr().out
    assert out.count("loaded") == 2 and out.count("missing") == 2
    assert main(["load", tables, uploads, "--stop"]) == 1
