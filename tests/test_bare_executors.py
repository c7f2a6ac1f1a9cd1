"""Test jobs on executors that cannot import the package, as on any cluster where it is not installed."""

import json
import os
import subprocess
import sys
from pathlib import Path

import chartmill

APPLICATION_SCRIPT = """
import importlib.util, json, sys

library, data_dir = sys.argv[1:]
sys.path.insert(0, library)
from chartmill import RuleSet, build_session, ingest_folder
from chartmill.queries import all_jobs
from chartmill.sources.landing import write_landing_folder

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
probe = spark.sparkContext.parallelize([0], 1).map(lambda _: importlib.util.find_spec("chartmill").origin)
files = spark.read.parquet(f"{data_dir}/landing_files.parquet")
write_landing_folder(files, "landing")
run = ingest_folder(spark, "landing", RuleSet.from_folder(spark, data_dir), "warehouse", manifest=files)
print(json.dumps({
    "seen by workers": probe.first(),
    "by manifest": run.files_received,
    "scanned": all_jobs()["scan_json_files"](spark, data_dir).count(),
    "by listing": all_jobs()["ingest_batch"](spark, data_dir).first()["files_received"],
}))
"""


def test_scan_and_ingest_run_without_package_on_executors(awkward_dir, tmp_path):
    # This stub shadows the package on executors, even where it is installed.
    stub_module = tmp_path / "chartmill.py"
    stub_module.write_text(
        "raise ModuleNotFoundError('chartmill is not installed on this worker')"
    )
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(chartmill.__file__).parents[1]),
        awkward_dir,
    ]
    environment = os.environ | {"PYTHONPATH": str(tmp_path)}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )

    assert result.returncode == 0, result.stderr[-3_000:]
    output = json.loads(result.stdout.splitlines()[-1])
    assert output.pop("seen by workers") == str(stub_module)
    assert len(set(output.values())) == 1 and output["scanned"] > 0
