"""Assertions for text augmentation: word swap, deletion, insertion and synonym replacement."""

import re
from collections import Counter


def tokenize_abstracts(tables) -> dict[int, list[str]]:
    """Return the lowercase tokens of each labelled abstract by page ID, skipping empty ones."""
    pages = (page for page in tables.rows("wiki_pages") if page["topic"] is not None)
    tokens_by_page = {
        page["page_id"]: re.findall(
            "[A-Za-z]+", re.sub("['’]", "", page["description"] or "")
        )
        for page in pages
    }
    return {
        page_id: [word.lower() for word in words]
        for page_id, words in tokens_by_page.items()
        if words
    }


def _edit_count(words) -> int:
    return max(1, len(words) // 10)


def _is_subsequence(candidate, sequence) -> bool:
    remaining = iter(sequence)
    return all(word in remaining for word in candidate)


def assert_swapped(original, variant):
    assert sorted(original) == sorted(variant)
    assert sum(a != b for a, b in zip(original, variant)) <= 2 * _edit_count(original)


def assert_deleted(original, variant):
    assert variant and _is_subsequence(variant, original)


def assert_inserted(original, variant, synonyms):
    assert _is_subsequence(original, variant) and variant[-1] == original[-1]
    assert len(variant) - len(original) <= _edit_count(original)
    for word in Counter(variant) - Counter(original):
        assert synonyms[word] & set(variant)


def assert_replaced(original, variant, synonyms):
    word_pairs = set(zip(original, variant, strict=True))
    assert len(word_pairs) == len(set(original))
    replacements = {old: new for old, new in word_pairs if old != new}
    assert all(new in synonyms[old] for old, new in replacements.items())
    assert len(replacements) == min(
        _edit_count(original), sum(bool(synonyms.get(w)) for w in set(original))
    )
