"""The command line: one table from a JSON policy, and a sweep from a JSON manifest."""

from __future__ import annotations

import json
import uuid

from lethe.__main__ import main
from lethe.sources.tables import save_as_table


def test_table_command(spark, lake, database, workdir, capsys):
    name = f"{database}.cli_{uuid.uuid4().hex[:6]}"
    save_as_table(spark.read.parquet(f"{lake}/member_records.parquet"), name)
    policy = {
        "columns": [{"name": "full_name"}, {"name": "birth_date_text", "type": "date", "format": "yyyy-MM-dd"}],
        "entry": {"name": "creation_date", "delay": 365},
    }
    path = f"{workdir}/policy.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump(policy, f)
    assert main(["table", "--table", name, "--policy", path, "--as-of", "2024-02-01"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["status"] == "ok" and out["rows_anonymized"] > 0


def test_sweep_command(spark, lake, database, workdir, capsys):
    manifest = spark.read.parquet(f"{lake}/dataset_manifest.parquet")
    path = f"{workdir}/manifest"
    manifest.write.json(path)
    audit = f"{database}.cli_audit_{uuid.uuid4().hex[:6]}"
    main(["sweep", "--manifest", path, "--as-of", "2024-02-01", "--audit-table", audit])
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert len(lines) == 24 and {x["status"] for x in lines} <= {"ok", "failed", "skipped"}
