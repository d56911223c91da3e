"""Detect and remove training documents that overlap with a benchmark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.frames import make_struct
from tillbook.llm.corpus import KEY, Corpus, anti_join_keys
from tillbook.llm.phrase_index import PhraseIndex
from tillbook.runtime import new_scratch_path


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least ``percent`` of its words.

    An n-gram is ``width`` words of a benchmark item. A match allows up to ``slop`` extra words
    between them.
    """

    width: int = 13
    percent: int = 5
    slop: int = 0


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by any
    n-gram match, and ``item_ids`` lists the matched item ids as sorted strings. Words are tokenized
    by ``PhraseIndex``; documents and benchmark items are never truncated.

    A null text has no words and is not contaminated. Items with no words match nothing. Items with
    a null id count toward ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Rows
    with a null or duplicate id are evaluated on their own text. Other columns are ignored. Empty
    ``docs`` produce an empty result, and an empty benchmark flags no documents.
    """
    corpus = Corpus(docs)
    return (
        corpus.select("doc_id")
        .join(_flag_contaminated(corpus, benchmark, rule), KEY)
        .drop(*KEY)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all input columns."""
    corpus = Corpus(docs)
    return anti_join_keys(
        corpus.rows(),
        _flag_contaminated(corpus, benchmark, rule).filter("contaminated").select(KEY),
    )


def _flag_contaminated(
    corpus: Corpus, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    index = PhraseIndex.build(corpus, new_scratch_path(corpus.spark, "phrase-index"))
    hits = (
        index.search(benchmark, rule.width, rule.slop)
        .groupBy(KEY)
        .agg(
            _count_covered_words(F.collect_set(F.struct("begin", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce(F.col("n_hit").cast("long"), F.lit(0))
    return (
        index.documents()
        .join(hits, KEY, "left")
        .select(
            *KEY,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_new_words = max_end - F.greatest(acc["reach"], span["begin"])
        return make_struct(reach=max_end, words=acc["words"] + n_new_words)

    initial = make_struct(reach=F.lit(0), words=F.lit(0))
    return F.aggregate(F.sort_array(spans), initial, add_span)["words"]
