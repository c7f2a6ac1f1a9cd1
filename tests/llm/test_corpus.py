import pytest

from chartmill.llm import corpus


@pytest.mark.parametrize("before", ["true", "false"])
def test_overlapping_writes_restore_shuffle_cleanup_config(spark, before):
    session = spark.newSession()
    session.conf.set(corpus._SHUFFLE_CLEANUP_KEY, before)
    contexts = [corpus._shuffle_cleanup_enabled(session) for _ in range(2)]
    values_after_exit = []
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        values_after_exit.append(session.conf.get(corpus._SHUFFLE_CLEANUP_KEY))
    assert values_after_exit == ["true", before]
