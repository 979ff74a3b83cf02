"""Easy Data Augmentation (EDA) of labelled sentences by small random edits (Wei and Zou, 2019).

The sentence table has a unique key and a ``words`` array. The synonym table has the columns
``synset`` and ``word``; different words in the same synset are synonyms. Edits reference a synonym
by its index within the synset, which a later join resolves. Synsets can therefore be arbitrarily
large: they are never collected into a row or expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trainyard.execution import lookup_table, materialize
from trainyard.functions.core import (
    let_bind,
    prevent_inlining,
    collection_literal,
    floor_fraction,
)
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.ordering import with_position

METHODS = ("replace", "insert", "swap", "delete")

# Attempt limits for edits that draw a word without synonyms, or the same position twice.
_INSERT_ATTEMPTS, _SWAP_ATTEMPTS = 9, 3

_SENSE_TYPE = "struct<synset: string, slot: long, size: long>"

# A pick is a deferred substitution: replace each ``token`` with the word at ``slot`` in ``synset``.
_PICKS_TYPE = "array<struct<token: string, synset: string, slot: long>>"

# Carry the original row on the first exploded element only, to avoid joining it back later.
_ROW_ON_FIRST_TOKEN_SQL = "if(place > 0, NULL, row) AS row"


def synsets_from_pairs(pairs: DataFrame) -> DataFrame:
    """Convert ``word`` and ``synonym`` pairs into two-word synsets."""
    return pairs.selectExpr(
        "to_json(sort_array(array(word, synonym))) AS synset",
        "explode(array(word, synonym)) AS word",
    )


@dataclass(frozen=True)
class SentenceAugmenter:
    """Generates sentence variants by editing about ``share`` of the words, and at least one.

    ``stop_words`` are never replaced. Replacement and insertion require ``synonyms``.
    """

    key: str
    synonyms: DataFrame | None = None
    stop_words: Sequence[str] = ()
    share: float = 0.1
    seed: int = DEFAULT_SEED

    def vary(self, sentences: DataFrame, method: str) -> DataFrame:
        """Apply one of ``METHODS``, replacing ``words`` with the augmented text ``variant``."""
        if method not in METHODS:
            raise ValueError(f"the method must be one of {METHODS}, got {method!r}")
        augmented_df = self._edit(sentences, array(lit(method)), [method])
        return augmented_df.drop("variant_no", "method")

    def variants(self, sentences: DataFrame, count: float = 9) -> DataFrame:
        """Return ``count`` rows per sentence: one-based ``variant_no``, ``method`` and ``variant``.

        Variants are sampled from a pool with the same number of candidates per method. Sampling
        happens first, so discarded candidates are never built. A ``count`` below 1 is an expected
        value: each method's single candidate is kept with probability ``count / 4``.
        """
        rng = KeyedRandom(self.seed, "methods", self.key)
        if count < 1:
            sampled_methods = F.filter(
                collection_literal(list(METHODS), "array<string>"),
                lambda method: rng.uniform(method) < count / len(METHODS),
            )
            return self._edit(sentences, sampled_methods, METHODS)
        count = int(count)
        candidates = transform(
            collection_literal(
                list(METHODS) * (count // len(METHODS) + 1), "array<string>"
            ),
            lambda method, index: struct(rng.bits(index), method.alias("method")),
        )
        return self._edit(
            sentences, F.slice(sort_array(candidates), 1, count)["method"], METHODS
        )

    def _edit(
        self, sentences: DataFrame, selected_methods: Column, methods: Sequence[str]
    ) -> DataFrame:
        """Build one variant per entry of ``selected_methods``, an array drawn from ``methods``."""
        columns = [*sentences.drop("words").columns, "variant_no", "method"]
        synonyms_df = (
            self._numbered_synonyms() if {"replace", "insert"} & set(methods) else None
        )
        if synonyms_df is not None:
            sentences = self._with_senses(sentences, synonyms_df)

        rng = KeyedRandom(self.seed, "edit", self.key, "variant_no", "method")
        num_edits = floor_fraction(size("words").cast("long"), self.share)
        num_edits = greatest(num_edits.cast("int"), lit(1))
        builders = {
            "replace": lambda: _replace(rng, num_edits, self.stop_words),
            "insert": lambda: _random_insertion(rng, num_edits),
            "swap": lambda: _with_empty_picks(_random_swap(rng, num_edits)),
            "delete": lambda: _with_empty_picks(_random_deletion(rng, self.share)),
        }
        edit = coalesce(
            *(when(col("method") == name, builders[name]()) for name in methods)
        )
        edited_df = (
            sentences.select(
                "*", posexplode(selected_methods).alias("variant_no", "method")
            )
            .withColumn("variant_no", col("variant_no") + 1)
            .select(*columns, inline(array(edit)))
            .select(*columns, array_join("words", " ").alias("variant"), "picks")
        )
        return (
            edited_df.drop("picks")
            if synonyms_df is None
            else self._fill_in_picks(edited_df, synonyms_df)
        )

    def _numbered_synonyms(self) -> DataFrame:
        """Return ``synset``, ``word``, the word's index ``slot`` and the synset's ``size``."""
        if self.synonyms is None:
            raise ValueError("replacing and inserting words needs a table of synonyms")
        distinct_df = (
            self.synonyms.selectExpr("string(synset) AS synset", "word")
            .dropna()
            .distinct()
        )
        numbered_df = with_position(
            materialize(distinct_df), ["word"], ["synset"], "slot", "size"
        )
        return lookup_table(numbered_df.filter("size > 1"))

    def _with_senses(self, sentences: DataFrame, synonyms_df: DataFrame) -> DataFrame:
        """Add ``known``: a sorted array of distinct words that have synonyms, with their senses."""
        senses_df = lookup_table(
            synonyms_df.groupBy("word").agg(
                expr("sort_array(collect_list(struct(synset, slot, size))) AS senses")
            )
        )
        return (
            sentences.select(struct("*").alias("row"))
            .selectExpr(
                "row", "posexplode_outer(array_distinct(row.words)) AS (place, word)"
            )
            .select(
                col("row")[self.key].alias("id"), "word", expr(_ROW_ON_FIRST_TOKEN_SQL)
            )
            .join(senses_df, "word", "left")
            .groupBy("id")
            .agg(
                F.first("row", ignorenulls=True).alias("row"),
                expr(
                    "collect_list(if(senses IS NULL, NULL, struct(word, senses))) AS known"
                ),
            )
            .select("row.*", prevent_inlining(sort_array("known")).alias("known"))
        )

    def _fill_in_picks(self, edited_df: DataFrame, synonyms_df: DataFrame) -> DataFrame:
        """Resolve ``picks`` to synonyms and substitute them for their tokens in ``variant``."""
        row = struct(*edited_df.drop("picks").columns).alias("row")
        substitutions_sql = (
            "sort_array(collect_list(if(token IS NULL, NULL, struct(token, word))))"
        )
        resolved_words = transform(
            split("variant", " "),
            lambda word: coalesce(
                _binary_search_entry("picked", "token", word)["word"], word
            ),
        )
        return (
            edited_df.select(self.key, "variant_no", "picks", row)
            .select("*", posexplode_outer("picks").alias("place", "pick"))
            .select(self.key, "variant_no", "pick.*", expr(_ROW_ON_FIRST_TOKEN_SQL))
            .join(synonyms_df, ["synset", "slot"], "left")
            .groupBy(self.key, "variant_no")
            .agg(
                F.first("row", ignorenulls=True).alias("row"),
                expr(substitutions_sql).alias("picked"),
            )
            .select("row.*", prevent_inlining(col("picked")).alias("picked"))
            .withColumn("variant", array_join(resolved_words, " "))
            .drop("picked")
        )


def _binary_search_entry(array_col: str, field: str, value: Column) -> Column:
    """Binary search an array sorted by ``field`` for the entry matching ``value``, else null.

    This avoids a map lookup, which Spark implements as a linear scan.
    """

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(array_col, next_index)[field] <= value, next_index).otherwise(
            index
        )

    bits = expr(f"sequence(int(log2(size({array_col}) + 1)), 0)")
    entry = get(array_col, aggregate(bits, lit(0), advance))
    return let_bind(entry, lambda candidate: when(candidate[field] == value, candidate))


def _with_empty_picks(words: Column) -> Column:
    return struct(words.alias("words"), array().cast(_PICKS_TYPE).alias("picks"))


def _random_synonym(rng: KeyedRandom, senses: Column, salt: Column) -> Column:
    """Return a random one of ``senses``, with ``slot`` set to another word in the same synset."""
    sense = get(senses, rng.fork("sense").below(size(senses), salt).cast("int"))
    offset = rng.fork("synonym").below(sense["size"] - 1, salt) + 1
    return sense.withField("slot", (sense["slot"] + offset) % sense["size"])


def _make_pick(token: Column, sense: Column) -> Column:
    fields = (sense[name].alias(name) for name in ("synset", "slot"))
    return struct(token.alias("token"), *fields)


def _replace(rng: KeyedRandom, num_edits: Column, stop_words: Sequence[str]) -> Column:
    """Choose replacement synonyms for up to ``num_edits`` distinct words."""

    def pick_synonym(entry: Column) -> Column:
        return _make_pick(
            entry["word"], _random_synonym(rng, entry["senses"], entry["word"])
        )

    stop_word_array = collection_literal(sorted(stop_words), "array<string>")
    keyed_entries = transform(
        F.filter(
            "known", lambda entry: ~array_contains(stop_word_array, entry["word"])
        ),
        lambda entry: struct(rng.bits(entry["word"]), entry.alias("entry")),
    )
    sampled_entries = F.slice(sort_array(keyed_entries), 1, num_edits)["entry"]
    return struct("words", transform(sampled_entries, pick_synonym).alias("picks"))


def _random_deletion(rng: KeyedRandom, probability: float) -> Column:
    """Drop each word with the given probability, keeping one random word if none would remain."""
    remaining_words = F.filter(
        "words", lambda _, index: rng.uniform(index) > probability
    )
    fallback_index = (
        rng.fork("spared").below(greatest(size("words"), lit(1))).cast("int")
    )
    return let_bind(
        remaining_words,
        lambda words: when(size(words) > 0, words).otherwise(
            F.slice("words", fallback_index + 1, 1)
        ),
    )


def _steps(num_edits: Column) -> Column:
    """Return step numbers 1..``num_edits`` for sequential edits, or none if ``words`` is empty."""
    return F.filter(sequence(lit(1), num_edits), lambda _: size("words") > 0)


def _random_positions(
    rng: KeyedRandom, words: Column, step: Column, count: int
) -> Column:
    """Return ``count`` random indices into ``words``, drawn independently for each ``step``."""
    attempts = sequence(lit(1), lit(count))
    return transform(
        attempts, lambda attempt: rng.below(size(words), step, attempt).cast("int")
    )


def _random_swap(rng: KeyedRandom, num_edits: Column) -> Column:
    """Swap two random words ``num_edits`` times."""

    def swap_at(words: Column, positions: Column) -> Column:
        first = positions[0]
        second = coalesce(get(positions, 1), positions[0])
        return transform(
            words,
            lambda word, index: when(index == first, get(words, second))
            .when(index == second, get(words, first))
            .otherwise(word),
        )

    def swap_once(words: Column, step: Column) -> Column:
        positions = array_distinct(
            _random_positions(rng, words, step, 1 + _SWAP_ATTEMPTS)
        )
        return let_bind(positions, lambda indices: swap_at(words, indices))

    return aggregate(_steps(num_edits), "words", swap_once)


def _random_insertion(rng: KeyedRandom, num_edits: Column) -> Column:
    """Insert ``num_edits`` synonyms as placeholder tokens, to be resolved later.

    An inserted word can be the source of a later insertion. The sentence is not modified between
    steps. Words are sampled by index, with inserted words numbered after the original ones. Each
    new word records the ``path`` of the word it precedes, followed by its own step number. Sorting
    by path then builds the sentence once.
    """
    num_words = size("words")

    def make_placeholder(index: Column) -> Column:
        return concat(
            lit("\t"), index.cast("string")
        )  # Real words never contain whitespace.

    def insert_once(inserted: Column, step: Column) -> Column:
        def draw_index(stream: KeyedRandom, *salts: Column) -> Column:
            return stream.below(num_words + size(inserted), step, *salts).cast("int")

        def get_senses(index: Column) -> Column:
            inserted_senses = array(get(inserted, index - num_words)["sense"])
            original_senses = _binary_search_entry(
                "known", "word", get("words", index)
            )["senses"]
            return when(index < num_words, original_senses).otherwise(inserted_senses)

        def make_insertion(sense: Column) -> Column:
            next_index = draw_index(rng.fork("place"))
            path = coalesce(
                get(inserted, next_index - num_words)["path"], array(next_index)
            )
            return struct(sense.alias("sense"), array_append(path, step).alias("path"))

        source_senses = aggregate(
            sequence(lit(1), lit(_INSERT_ATTEMPTS)),
            lit(None).cast(f"array<{_SENSE_TYPE}>"),
            lambda acc, attempt: coalesce(
                acc, let_bind(draw_index(rng, attempt), get_senses)
            ),
        )
        return let_bind(
            source_senses,
            lambda senses: when(senses.isNull(), inserted).otherwise(
                array_append(
                    inserted, make_insertion(_random_synonym(rng, senses, step))
                )
            ),
        )

    def with_sort_key(path: Column, word: Column) -> Column:
        # The trailing sentinel sorts a word after all words inserted in front of it.
        return struct(
            array_append(path, num_edits + 1).alias("path"), word.alias("word")
        )

    def build_sentence(inserted: Column) -> Column:
        original_words = transform(
            "words", lambda word, index: with_sort_key(array(index), word)
        )
        new_words = transform(
            inserted,
            lambda entry, index: with_sort_key(entry["path"], make_placeholder(index)),
        )
        picks = transform(
            inserted,
            lambda entry, index: _make_pick(make_placeholder(index), entry["sense"]),
        )
        words = sort_array(concat(original_words, new_words))["word"]
        return struct(words.alias("words"), picks.alias("picks"))

    empty_insertions = array().cast(
        f"array<struct<sense: {_SENSE_TYPE}, path: array<int>>>"
    )
    return aggregate(_steps(num_edits), empty_insertions, insert_once, build_sentence)
