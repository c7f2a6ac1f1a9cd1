"""Turn scanned medical reports into clean claim, lab and medication tables with Spark."""

import sys

from pyspark import cloudpickle

from chartmill.operators.fingerprints import DedupPolicy
from chartmill.plans.ingest import ingest_files, ingest_folder
from chartmill.rules import RuleSet
from chartmill.session import build_session
from chartmill.sources.file_store import FileStore
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.notices import NoticeLoader, RetryPolicy

__all__ = [
    "DedupPolicy",
    "FileStore",
    "NoticeLoader",
    "RetryPolicy",
    "RuleSet",
    "Warehouse",
    "build_session",
    "ingest_files",
    "ingest_folder",
]

# Pickle this package's functions and classes by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
