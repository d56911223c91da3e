"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed character
n-grams. An SVM for two related languages is trained on only those two, so its weights focus on the
features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    flatten_list_array,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from tillbook.llm.letters import MARK, NO_LETTER, to_code_points, script_table
from tillbook.llm.tasks import Columns, map_texts, to_utf8_bytes
from tillbook.runtime import repartition_if_needed

# ISO 639-1 codes grouped by language family branch. Unlisted labels fall into the "other" family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indic": "as bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}
UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
# Knuth's multiplicative hash constant for 32-bit integers.
NGRAM_HASH_MULTIPLIER = np.uint32(2654435761)
CHUNK_BYTES = 1 << 19
# Each SVM takes 256 KB, so these limits keep a model below 256 MB.
MAX_LANGUAGES = 200
MAX_SVMS = 1000
SVM_PENALTY = 10.0
EPOCHS = 30
CONVERGENCE_TOLERANCE = 0.01
# Maps a margin of 1, where an SVM's support vectors lie, to 95% confidence.
CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse matrix with one L2-normalized row per text. Texts without letters get empty rows."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Self:
        """Build features from the square roots of hashed n-gram frequencies.

        Text is lowercased, and non-letters are replaced with spaces.
        """
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        sizes = [len(text) for text in padded]
        code_points = to_code_points("".join(padded) + " " * MAX_NGRAM_LENGTH)
        script_ids = script_table()[code_points]
        code_points = np.where(
            script_ids == NO_LETTER, np.uint32(ord(" ")), code_points
        )
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, sizes
        )
        offsets = sizes_to_offsets(sizes)
        has_letter = np.minimum.reduceat(script_ids, offsets[:-1]) < MARK

        hashes = np.zeros(len(row_bits), np.uint32)
        keys = []
        is_valid_start = np.repeat(has_letter, sizes)
        for length in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ code_points[length : length + len(row_bits)]
            ) * NGRAM_HASH_MULTIPLIER
            keys.append((row_bits | hashes >> 32 - FEATURE_BITS)[is_valid_start])
            is_valid_start[np.maximum(offsets[1:] - 1 - length, offsets[:-1])] = False
        sorted_keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(sorted_keys)
        unique_keys = sorted_keys[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        offsets = np.searchsorted(
            unique_keys >> FEATURE_BITS, np.arange(len(texts) + 1)
        )
        values = np.sqrt(
            counts / np.repeat(np.diff(run_offsets[offsets]), np.diff(offsets))
        )
        columns = unique_keys & (1 << FEATURE_BITS) - 1
        return cls(columns.astype(np.int32), values.astype(np.float32), offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        """Return a matrix containing the selected rows."""
        sizes = np.diff(self.bounds)[row_indices]
        entries = concat_ranges(self.bounds[row_indices], sizes)
        return type(self)(
            self.columns[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's signed SVM margin. The last element of ``weights`` is the bias."""
        return row_sums(weights[self.columns] * self.values, self.bounds) + weights[-1]


@dataclass(frozen=True)
class LanguageClassifier:
    """A classifier with one SVM per pair of families and per pair of languages within a family."""

    families: dict[str, tuple[str, ...]]
    machines: dict[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = 2000,
        family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns, fitting each SVM in a separate task.

        Up to ``examples_per_language`` distinct, untruncated texts per language are sampled by
        hash. Rows with a null language or no letters are ignored.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        hashed_docs = labelled.withColumn(
            "draw", F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
        )
        distinct_counts = hashed_docs.groupBy("lang").agg(F.count_distinct("draw"))
        text_counts = dict(distinct_counts.take(MAX_LANGUAGES + 1))
        members = defaultdict(list)
        for language in sorted(text_counts):
            members[family_by_language.get(language, "other")].append(language)
        families = {family: tuple(members[family]) for family in sorted(members)}
        class_pairs = [
            pair
            for classes in (
                families.values(),
                *map(_singleton_groups, families.values()),
            )
            for pair in combinations(classes, 2)
        ]
        if len(text_counts) > MAX_LANGUAGES or len(class_pairs) > MAX_SVMS:
            raise ValueError("Too many languages for one model; name their families.")
        if not class_pairs:
            return cls(families, {})
        examples = _sample_examples(hashed_docs, text_counts, examples_per_language)
        return cls(
            families,
            dict(zip(class_pairs, _train_svms(examples, class_pairs), strict=True)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``family`` for each row.

        Predictions use only ``text``, without truncation. A null text or one without letters gets
        ``und`` with score 0, as does every text if the model has no languages. Ties go to the class
        with the highest minimum margin. Every row gets a prediction, including duplicates and
        regardless of id. Other columns are ignored, and empty input produces empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            repartition_if_needed(
                docs.select(
                    F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
                )
            ),
            lambda _, texts: model.value._classify(FeatureMatrix.of(texts)),
            "doc_id long, lang_pred string, score double, family string",
            CHUNK_BYTES,
        )

    def _classify(self, features: FeatureMatrix) -> Columns:
        n_rows = len(features.bounds) - 1
        languages = np.full(n_rows, UNDETERMINED, object)
        families = np.full(n_rows, None, object)
        scores = np.zeros(n_rows)
        if self.families:
            family_preds, family_scores = self._vote(
                features, list(self.families.values())
            )
            for index, (family, members) in enumerate(self.families.items()):
                rows = np.flatnonzero(
                    (family_preds == index) & (np.diff(features.bounds) > 0)
                )
                language_preds, language_scores = self._vote(
                    features.take(rows), _singleton_groups(members)
                )
                languages[rows], families[rows] = (
                    np.array(members, object)[language_preds],
                    family,
                )
                scores[rows] = family_scores[rows] * language_scores
        return {"lang_pred": languages, "score": scores, "family": families}

    def _vote(
        self, features: FeatureMatrix, classes: list[tuple[str, ...]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each row's top-voted class and its lowest pairwise confidence."""
        n_rows = len(features.bounds) - 1
        votes = np.zeros((len(classes), n_rows))
        min_confidence = np.ones((len(classes), n_rows))
        for i, j in combinations(range(len(classes)), 2):
            margins = features.margins(self.machines[classes[i], classes[j]])
            confidence = (1 + np.tanh(CONFIDENCE_SLOPE * margins / 2)) / 2
            for class_index, probability in ((i, confidence), (j, 1 - confidence)):
                votes[class_index] += probability > 0.5
                min_confidence[class_index] = np.minimum(
                    min_confidence[class_index], probability
                )
        predictions = (votes + min_confidence).argmax(axis=0)
        return predictions, min_confidence[predictions, np.arange(n_rows)]


def fit_svm(features: FeatureMatrix, labels: np.ndarray) -> np.ndarray:
    """Fit a soft-margin SVM by dual coordinate descent and return its weights and bias.

    ``labels`` must be +1 or -1.
    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    duals = np.zeros(len(labels))
    columns = np.split(features.columns, features.bounds[1:-1])
    values = np.split(features.values, features.bounds[1:-1])
    squared_norms = row_sums(features.values**2, features.bounds) + 1
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            residual = 1 - labels[row] * (
                weights[columns[row]] @ values[row] + weights[-1]
            )
            step = (
                min(max(duals[row] + residual / squared_norms[row], 0), SVM_PENALTY)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[columns[row]] += step * labels[row] * values[row]
                weights[-1] += step * labels[row]
        if np.abs(duals - previous_duals).max() < CONVERGENCE_TOLERANCE:
            break
    return weights.astype(np.float32)


def _singleton_groups(languages: Sequence[str]) -> list[tuple[str, ...]]:
    return [(language,) for language in languages]


def _sample_examples(
    hashed_docs: DataFrame, text_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Return features for the ``limit`` texts with the lowest ``draw`` in each language.

    A pre-filter drops most other texts before the shuffle.
    """
    fractions = [
        min((1.25 * limit + 50) / count, 1.0) for count in text_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))

    def extract_features(_: pa.RecordBatch, texts: list[bytes]) -> Columns:
        features = FeatureMatrix.of(texts)
        return {
            "columns": to_list_array(features.columns, features.bounds),
            "values": to_list_array(features.values, features.bounds),
        }

    texts = (
        hashed_docs.filter(F.col("draw") < fraction)
        .withColumn("text", to_utf8_bytes("text"))
        .distinct()
    )
    schema = "lang string, draw double, columns array<int>, values array<float>"
    featurized = map_texts(texts, extract_features, schema, CHUNK_BYTES)
    return featurized.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _train_svms(
    examples: DataFrame, class_pairs: list[tuple[tuple[str, ...], tuple[str, ...]]]
) -> list[np.ndarray]:
    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
        columns, offsets = flatten_list_array(rows["columns"].combine_chunks())
        values, _ = flatten_list_array(rows["values"].combine_chunks())
        weights = fit_svm(
            FeatureMatrix(columns, values, offsets), rows["sign"].to_numpy()
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    assignments = [
        (language, svm_id, label)
        for svm_id, pair in enumerate(class_pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    assignments_df = examples.sparkSession.createDataFrame(
        assignments, "lang string, machine int, sign int"
    )
    trained = (
        examples.join(F.broadcast(assignments_df), "lang")
        .groupBy("machine")
        .applyInArrow(train, "machine int, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(trained.collect())
    ]
