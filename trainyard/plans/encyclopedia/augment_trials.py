"""Experiments measuring the effect of text augmentation on topic classifier accuracy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    split,
)

from trainyard.execution import (
    MAX_CLASSES,
    collect_bounded,
    run_concurrently,
    materialize,
)
from trainyard.functions.core import collection_literal
from trainyard.models.text import TextClassifier, with_term_vector
from trainyard.operators.selection import union_with_source
from trainyard.operators.splits import holdout
from trainyard.operators.text_augment import SentenceAugmenter
from trainyard.sources.sinks import write_report, write_table

# Number of variants per training sentence. Values below 1 are expected counts.
AUGMENTATION_SETTINGS = {"none": 0, "half": 0.5, "nine": 9}

_WORD_BUCKETS = 1 << 16


def compare_augmentation(
    sentences: DataFrame,
    augmenter: SentenceAugmenter,
    output: str,
    settings: Mapping[str, float] = AUGMENTATION_SETTINGS,
    test_share: float = 0.1,
) -> DataFrame:
    """Fit a ``topic`` classifier per setting and evaluate each on the same unaugmented test set.

    Returns ``split``, ``variants`` and ``prediction`` for each ``setting`` and sentence.
    """
    key = augmenter.key
    sentences = materialize(holdout(sentences, key, test_share))
    train = sentences.filter("split = 'train'").select(key, "topic", "words")
    topic_rows = collect_bounded(
        train.select("topic").distinct(), MAX_CLASSES, "topics"
    )
    topics = collection_literal(sorted(row.topic for row in topic_rows), "array<int>")
    argmax = array_position("probabilities", array_max("probabilities")).cast("int") - 1
    prediction = get(topics, least(argmax, lit(len(topic_rows) - 1))).alias(
        "prediction"
    )

    def run_trial(num_variants: float) -> DataFrame:
        variants = materialize(augmenter.variants(train, num_variants))
        augmented = variants.select(key, "topic", split("variant", " ").alias("words"))
        examples = train.unionByName(augmented).withColumn(
            "label", array_position(topics, col("topic")) - 1
        )
        classifier = TextClassifier.fit_naive_bayes(
            _vectorize_sentences(examples), max(len(topic_rows), 2)
        )
        variants_by_key = variants.groupBy(key).agg(
            expr(
                "sort_array(collect_list(struct(variant_no, variant))).variant AS variants"
            )
        )
        return (
            classifier.with_probabilities(_vectorize_sentences(sentences))
            .join(variants_by_key, key, "left")
            .withColumn("variants", coalesce("variants", array()))
            .select(key, "topic", "split", "variants", prediction)
        )

    trials = run_concurrently(
        sentences.sparkSession, *(partial(run_trial, n) for n in settings.values())
    )
    results = write_table(
        union_with_source(dict(zip(settings, trials)), "setting"), f"{output}/trials"
    )
    summary = results.groupBy("setting").agg(
        expr("sum(if(split = 'train', 1 + size(variants), 0)) AS n_training_sentences"),
        expr(
            "avg(if(split = 'test', int(prediction <=> topic), NULL)) AS test_accuracy"
        ),
    )
    write_report(summary, output, "settings")
    return results


def _vectorize_sentences(sentences: DataFrame) -> DataFrame:
    return with_term_vector(sentences, col("words"), _WORD_BUCKETS)
