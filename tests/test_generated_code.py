"""Test whole-stage codegen for the transformations that run once per lab line. The input document is synthetic."""

from chartmill import RuleSet
from chartmill.operators import facts
from tests.test_shuffle_volume import make_file_disposition_df

MAX_JIT_METHOD_BYTES = 8_000


def test_lab_rows_codegen_methods_stay_well_below_jit_size_limit(cluster, awkward_dir):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    rules = RuleSet.from_folder(cluster, awkward_dir)
    stages = (
        facts.lab_rows(make_file_disposition_df(cluster, rules), rules)
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_JIT_METHOD_BYTES * 0.75
