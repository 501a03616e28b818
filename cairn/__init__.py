"""cairn: Spark jobs that audit, plan and reconcile source-control and work-item migrations.

The library works on data landed from DevOps servers (Git repositories, TFVC
change logs, work items, projects and processes) and on the operator's
manifest.  Every job is a pure ``DataFrame -> DataFrame`` transformation that
Catalyst plans; jobs that must produce files (reports, staged tables,
changeset documents) live in :mod:`cairn.plans` and write through
:mod:`cairn.sources`.

Layout:

* :mod:`cairn.functions`  column expressions (text, paths, encodings, times)
* :mod:`cairn.operators`  table-level operators (dedupe, joins, rankings,
  git, tfvc, change log, work items, rules, reconciliation)
* :mod:`cairn.sources`    readers and writers (landed tables, manifests,
  API pages, snapshot folders, staging, reports, changeset documents)
* :mod:`cairn.plans`      end-to-end jobs taking ``(spark, tables_dir)``
* :mod:`cairn.streaming`  incremental jobs on Structured Streaming
"""

__all__ = ["session"]
