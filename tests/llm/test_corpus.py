"""Tests for identifying documents with null or duplicate ids."""

from tests.llm.support import EDGE_CASE_ROWS, assert_rows, documents, random_text
from tillbook.llm import corpus as corpus_module
from tillbook.llm.corpus import NO_ID, Corpus


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_row_counts(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(plan.plan())
    children, counts = plan.children(), []
    if node_type == "ShuffleExchangeExec":
        counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return counts + [
        n
        for i in range(children.size())
        for n in get_shuffle_row_counts(children.apply(i))
    ]


def test_deduplication_shuffles_only_duplicate_rows(spark):
    rows = [(doc_id, random_text(doc_id, 5)) for doc_id in range(500)]
    corpus = Corpus(documents(spark, [*rows, rows[0]]))
    deduplicated_df = corpus.once(corpus.rows())
    assert len(deduplicated_df.collect()) == len(rows)
    assert (
        0
        < max(
            get_shuffle_row_counts(deduplicated_df._jdf.queryExecution().executedPlan())
        )
        <= 2
    )


def test_texts_are_deduplicated_despite_bitmap_false_positives(spark, monkeypatch):
    monkeypatch.setattr(corpus_module, "FILTER_BITS", 2)
    expected = {
        (NO_ID if key is None else key, (text or "").encode())
        for key, text in EDGE_CASE_ROWS
    }
    assert_rows(
        Corpus(documents(spark, EDGE_CASE_ROWS)).texts(), expected, "key", "text"
    )
