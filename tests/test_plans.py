"""The physical plans have the shape the jobs rely on for scale."""

from kestrel.plans import keyed, words
from tests.conftest import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_is_a_take_ordered(spark):
    assert "TakeOrderedAndProject" in executed(words.top_words(spark, data_dir("sf0.001")))


def test_regrouping_on_the_same_key_adds_no_exchange(spark):
    plan = executed(words.word_count_scaled(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_chosen_words_are_broadcast(spark):
    plan = executed(words.top_word_tokens(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_numbering_reads_one_checkpointed_sort(spark):
    plan = executed(keyed.sort_global(spark, data_dir("sf0.001")))
    assert "rangepartitioning" not in plan and "Scan ExistingRDD" in plan
