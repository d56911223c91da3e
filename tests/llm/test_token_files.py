"""Tests for writing token ids to ORC and reading them back."""

from itertools import accumulate

from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.brute_force import by_id
from tests.llm.support import EDGE_CASE_ROWS, assert_rows, documents, random_text
from tests.support import session_settings
from tillbook.llm.plans import training_vocabulary
from tillbook.llm.token_files import TokenFiles
from tillbook.llm.vocabulary import Vocabulary


def count_scanned_rows(df):
    """Run a filtered scan and return the number of rows the ORC reader decoded."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, as_if_large):
    rows = [
        *((100 - seed, random_text(seed, seed)) for seed in range(60)),
        *EDGE_CASE_ROWS,
    ]
    vocabulary = training_vocabulary()
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, rows), vocabulary, end_id=2)
    encode = Tokenizer.from_file(vocabulary.path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_rows(files.read(), expected, "doc_id", "ids")

    paths = sorted(tmp_path.glob("tokens/*.orc"))
    stored_rows = [row for path in paths for row in orc.read_table(path).to_pylist()]
    assert len(paths) > 1
    assert [row["doc_id"] for row in stored_rows] == [
        doc_id for doc_id, _ in sorted(rows, key=by_id)
    ]
    starts = accumulate((len(row["ids"]) for row in stored_rows), initial=0)
    expected_spans = [
        (start, len(row["ids"]), row["ids"]) for start, row in zip(starts, stored_rows)
    ]
    assert_rows(files.read(), expected_spans, "start", "n_tokens", "ids")


def test_whitespace_preserving_vocabulary_encodes_full_text(spark, tmp_path):
    vocabulary = Vocabulary.named("byte_bpe_50k.json")
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, [(1, " two  words\n")]), vocabulary, end_id=50256)
    assert (
        Tokenizer.from_file(vocabulary.path).decode(files.read().first().ids)
        == " two  words\n"
    )


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    files = TokenFiles(spark, str(tmp_path), stripe_bytes=1 << 14, index_stride=1_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        files.write(docs, training_vocabulary(), end_id=2)
    (path,) = tmp_path.glob("tokens/*.orc")
    with path.open("rb") as file:
        orc_file = orc.ORCFile(file)
        assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1_000)
        assert orc_file.nstripes > 3

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert files.read().select(F.spark_partition_id()).distinct().count() > 1
    stored_df = spark.read.orc(str(path))
    assert 1 <= count_scanned_rows(stored_df.filter("doc_id = 20200")) <= 1_000
    # This odd id is absent but within the min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(stored_df.filter("doc_id = 20201")) == 0
    plan = files.read().filter("doc_id = 7")._jdf.queryExecution().sparkPlan()
    assert "EqualTo(doc_id,7)" in plan.collectLeaves().head().metadata().apply(
        "PushedFilters"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), training_vocabulary(), end_id=2)
    assert_rows(files.read(), [])
