"""Command line: ``python -m lethe`` (or ``spark-submit lethe/__main__.py`` with the
package shipped through ``--py-files``).

Sweep a governance manifest::

    python -m lethe sweep --manifest /lake/governance/manifest.json \
        --as-of 2024-02-01 --audit-table ops.anonymization_audit --notifications /lake/ops/notifications/2024-02-01

Anonymize one table with a policy written as JSON::

    python -m lethe table --table crm.members --policy policy.json --as-of 2024-02-01

A policy file holds ``{"columns": [{"name": ..., "type": ..., "format": ...}],
"entry": {"name": ..., "delay": ..., "format": ...}}`` and optionally ``seed``, ``key``,
``on_error``, ``mask_undated``, ``consent_column``, ``mentions``, ``masked_through``
and ``arrival``. ``--manifest`` may also name a catalog table holding manifest records.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from collections.abc import Sequence

from lethe.policy import ColumnRule, EntryDate, Policy


def policy_from_json(doc: dict, as_of: dt.date) -> Policy:
    columns = tuple(ColumnRule(c["name"], c.get("type"), c.get("format")) for c in doc["columns"])
    e = doc["entry"]
    entry = EntryDate(e["name"], int(e["delay"]), e.get("type"), e.get("format"))
    options = {k: doc[k] for k in ("seed", "on_error", "mask_undated", "consent_column", "text_engine", "mentions", "arrival") if k in doc}
    if "key" in doc:
        options["key"] = tuple(doc["key"])
    if doc.get("masked_through"):
        options["masked_through"] = dt.date.fromisoformat(doc["masked_through"])
    return Policy(columns, entry, as_of, **options)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lethe", description="Retention-driven anonymization on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sweep = sub.add_parser("sweep", help="anonymize every ready entry of a manifest")
    sweep.add_argument("--manifest", required=True, help="JSON file or catalog table of manifest records")
    sweep.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    sweep.add_argument("--audit-table", required=True)
    sweep.add_argument("--sweep-id", default=None, help="resume the sweep with this id")
    sweep.add_argument("--notifications", default=None, help="folder for JSON notifications")
    sweep.add_argument("--parallelism", type=int, default=1, help="tables anonymized at the same time")
    table = sub.add_parser("table", help="anonymize one catalog table")
    table.add_argument("--table", required=True)
    table.add_argument("--policy", required=True, help="JSON policy file")
    table.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    table.add_argument("--dataset-id", default=None)
    table.add_argument("--audit-table", default=None)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.enableHiveSupport().getOrCreate()
    if args.command == "sweep":
        from lethe.plans.manifest import read_manifest_json, worklist_from_manifest
        from lethe.plans.sweep import anonymize_many, sweep_audit_rows

        if args.manifest.endswith(".json") or "/" in args.manifest:
            manifest = read_manifest_json(spark, args.manifest)
        else:
            manifest = spark.table(args.manifest)
        result = anonymize_many(
            spark, worklist_from_manifest(manifest), args.as_of, sweep_id=args.sweep_id,
            audit_table=args.audit_table, notifications_path=args.notifications, parallelism=args.parallelism,
        )
        rows = sweep_audit_rows(result).collect()
        for r in rows:
            print(json.dumps({"dataset_id": r.dataset_id, "status": r.status, "rows_anonymized": r.rows_anonymized,
                              "error": r.error}))
        return 0 if all(r.status != "failed" for r in rows) else 1
    from lethe.plans.table_job import anonymize_table

    with open(args.policy, encoding="utf-8") as f:
        policy = policy_from_json(json.load(f), args.as_of)
    record = anonymize_table(spark, args.table, policy, dataset_id=args.dataset_id, audit_table=args.audit_table)
    print(json.dumps({"dataset_id": record.dataset_id, "status": record.status,
                      "rows_anonymized": record.rows_anonymized, "error": record.error}))
    return 0 if record.status == "ok" else 1


if __name__ == "__main__":
    sys.exit(main())
