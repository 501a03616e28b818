"""Command line for the end-to-end runs: ``python -m cairn <run> --tables DIR --out DIR``."""

from __future__ import annotations

import argparse

from cairn.plans import runs
from cairn.session import build_session

RUNS = {
    "git-discovery": lambda s, a: runs.run_git_discovery(s, a.tables, a.out),
    "tfvc-discovery": lambda s, a: runs.run_tfvc_discovery(s, a.tables, a.out),
    "work-item-discovery": lambda s, a: runs.run_work_item_discovery(s, a.tables, a.out),
    "collection-inventory": lambda s, a: runs.run_collection_inventory(s, a.tables, a.out),
    "manifest-validation": lambda s, a: runs.run_manifest_validation(s, a.tables, a.out),
    "reconciliation": lambda s, a: runs.run_reconciliation(s, a.tables, a.staging or f"{a.out}/staging", a.out),
    "tfvc-migration": lambda s, a: runs.run_tfvc_migration(s, a.tables, a.out, a.collection, a.project,
                                                           a.target_root or f"$/{a.project}", a.batch_size),
    "tfvc-history-migration": lambda s, a: runs.run_tfvc_history_migration(s, a.tables, a.out),
    "work-item-history-migration": lambda s, a: runs.run_work_item_history_migration(s, a.tables, a.out),
    "link-migration": lambda s, a: runs.run_link_migration(s, a.tables, a.out, s.read.parquet(a.copies) if a.copies else None),
    "work-item-migration": lambda s, a: runs.run_work_item_migration(s, a.tables, a.out, replay=a.replay),
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cairn", description=__doc__)
    p.add_argument("run", choices=sorted(RUNS))
    p.add_argument("--tables", required=True, help="folder of landed Parquet tables")
    p.add_argument("--out", required=True, help="output folder (must not hold earlier reports)")
    p.add_argument("--staging", help="staging folder for reconciliation")
    p.add_argument("--collection", help="source collection of a TFVC migration")
    p.add_argument("--project", help="source project of a TFVC migration")
    p.add_argument("--target-root", help="target root path of a TFVC migration")
    p.add_argument("--batch-size", type=int, default=1000, help="changes per changeset document")
    p.add_argument("--copies", help="Parquet table (address, copy) of copied attachments for a link migration")
    p.add_argument("--replay", action="store_true", help="write replayed revisions too")
    args = p.parse_args(argv)
    spark = build_session()
    RUNS[args.run](spark, args)


if __name__ == "__main__":
    main()
