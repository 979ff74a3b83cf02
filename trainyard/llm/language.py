"""Document language identification with a byte-level recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from trainyard.execution import collect_bounded, create_local_df, repartition_if_small
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.llm.recurrent import SEGMENT_BYTES, ByteGru, to_segments
from trainyard.llm.texts import to_offsets_and_bytes, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SEGMENTS_PER_BATCH = 512

# Maps ASCII letters to lowercase, non-ASCII bytes to themselves, and all other bytes to 0.
_LETTER_LOOKUP = np.array(
    [b if b > 0x7F else (b | 0x20) * chr(b).isalpha() for b in range(256)], np.uint16
)
# A language's common bigrams are the most frequent ones that cover this fraction of its sample.
_COMMON_BIGRAM_COVERAGE = 0.95


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the ``languages``, their classifier network and their common byte bigrams."""

    languages: tuple[str, ...]
    network: ByteGru | None
    usual_pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        samples_per_language: int = 2000,
        segments_per_document: int = 1,
        units: int = 8,
        steps: int = 200,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows that have no label or no letters.

        The training sample takes ``segments_per_document`` random segments from each of at most
        ``samples_per_language`` random documents per language. Documents are sampled by a hash of
        ``doc_id``, so the sample does not depend on partitioning.
        """
        sample = _sample_segments(
            labelled, samples_per_language, segments_per_document, seed
        )
        if not sample:
            return cls((), None, np.zeros((0, 1 << 16), bool))
        names, texts = zip(*sample)
        languages, labels = np.unique(np.array(names, object), return_inverse=True)
        network = ByteGru.fit(to_segments(texts)[0], labels, units, steps, seed)
        corpora = (
            b" ".join(text for name, text in sample if name == language)
            for language in languages
        )
        return cls(
            tuple(languages),
            network,
            np.array(list(map(_find_common_bigrams, corpora))),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` (its mean probability) and ``familiarity``.

        The network can only predict languages it was trained on. ``familiarity`` helps detect
        out-of-distribution text: it is the fraction of the text's letter bigrams that are common in
        the predicted language.

        Each row is classified independently from its full ``text``, split into segments. Empty
        input returns an empty result. Ties resolve to the first language in sort order. Null texts
        and texts without letters get 'und' with zero scores, as do all texts if the training set
        was empty.
        """
        rows = repartition_if_small(docs.drop("lang_pred", "score", "familiarity"))
        input_text = when(_has_letter(), col("text")).otherwise("")
        predictions = rows.select(
            struct("*").alias("row"), self._judge(input_text).alias("verdict")
        )
        return predictions.select("row.*", "verdict.*")

    def _judge(self, text: Column) -> Column:
        @arrow_udf("lang_pred string, score double, familiarity double")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._verdicts(chunk["text"]) for chunk in chunks])

        # Mark as nondeterministic, or a filter on the prediction is pushed down and reruns the UDF.
        return predict_language.asNondeterministic()(text.cast("binary"))

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        probabilities = self._pooled(texts)
        best = probabilities.argmax(axis=1)
        names = pa.array([UNDETERMINED, *self.languages], pa.string()).take(best)
        columns = [
            names,
            probabilities.max(axis=1),
            (best > 0) * self._familiarity(texts, best - 1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "familiarity"]
        )

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean probability per language, after a zero column for 'und'."""
        segments, text_indices = to_segments(texts.to_pylist())
        sums = np.zeros((len(texts), 1 + len(self.languages)))
        for start in range(
            0, len(segments) if self.languages else 0, _SEGMENTS_PER_BATCH
        ):
            batch_slice = slice(start, start + _SEGMENTS_PER_BATCH)
            per_segment = (
                self.network.probabilities(segments[batch_slice]).sum(axis=0).T
            )
            np.add.at(sums[:, 1:], text_indices[batch_slice], per_segment)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def _familiarity(self, texts: pa.Array, language_indices: np.ndarray) -> np.ndarray:
        """Return each text's common-bigram ratio, with a pseudocount of 2 to tolerate a rare word."""
        offsets, data = to_offsets_and_bytes(texts)
        ratios = np.ones(len(texts))
        for row in np.flatnonzero(language_indices >= 0):
            bigrams = _extract_byte_bigrams(data[offsets[row] : offsets[row + 1]])
            is_common = self.usual_pairs[language_indices[row]][bigrams]
            ratios[row] = (np.count_nonzero(is_common) + 2) / (len(is_common) + 2)
        return ratios


def _extract_byte_bigrams(data: np.ndarray) -> np.ndarray:
    """Return the byte bigrams within words, each encoded as a 16-bit integer."""
    letters = _LETTER_LOOKUP.take(data)
    return (letters[:-1] << 8 | letters[1:])[(letters[:-1] > 0) & (letters[1:] > 0)]


def _find_common_bigrams(sample: bytes) -> np.ndarray:
    counts = np.bincount(
        _extract_byte_bigrams(np.frombuffer(sample, np.uint8)), minlength=1 << 16
    )
    sorted_counts = np.sort(counts)[::-1]
    min_count = sorted_counts[
        sorted_counts.cumsum().searchsorted(_COMMON_BIGRAM_COVERAGE * counts.sum())
    ]
    return counts >= max(min_count, 1)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_segments(
    labelled: DataFrame, max_docs: int, n_segments: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample distinct (language, segment) pairs, downsampling each language before ranking."""
    valid_docs = labelled.select("doc_id", "text", "lang").filter(
        isnotnull("lang") & _has_letter()
    )
    counts = collect_bounded(
        valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    fractions = [(lang, 2.0 * max_docs / count) for lang, count in counts]
    fractions = create_local_df(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 53)) / (1 << 53)
    n_starts = greatest(octet_length("text") - SEGMENT_BYTES + 1, lit(1))
    starts = (
        pmod(F.hash(lit(seed + n), "text"), n_starts) + 1 for n in range(n_segments)
    )
    segments = array(
        *(
            substring(col("text").cast("binary"), start, SEGMENT_BYTES)
            for start in starts
        )
    )
    language_window = Window.partitionBy("lang").orderBy("ticket", "segments")
    sampled = (
        valid_docs.join(broadcast(fractions), "lang")
        .filter(sample_key < col("share"))
        .select("lang", sample_key.alias("ticket"), segments.alias("segments"))
        .withColumn("place", row_number().over(language_window))
        .filter(col("place") <= max_docs)
    )
    return sorted(
        {
            (row.lang, bytes(segment))
            for row in sampled.collect()
            for segment in row.segments
        }
    )
