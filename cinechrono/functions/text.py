"""Tag-text cleaning as column expressions (no Python per row).

The cleaning steps and their order are fixed, because the vocabulary and every
feature name depend on them:

1. a null tag becomes the word ``nan``;
2. every character that is not a Unicode letter, digit or underscore becomes a
   space;
3. a single ASCII letter with whitespace on both sides is replaced, with that
   whitespace, by one space, scanning left to right without overlap
   (``' a b c d '`` gives ``' b d '``);
4. whitespace runs become one space;
5. a leading lower-case ``b`` followed by whitespace is removed (left over from
   ``b'...'`` byte-string wrappers);
6. lower-case;
7. split on spaces, dropping empty tokens;
8. tokens listed in a lemma table become their base form;
9. stop words are dropped, checked *after* lemmas (``was`` becomes ``wa`` and
   then survives);
10. tokens are joined with single spaces.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything outside letters, digits and underscore (Unicode-aware classes).
NON_WORD = r"[^\p{L}\p{N}_]"
LONE_ASCII_LETTER = r"\s+[a-zA-Z]\s+"
WHITESPACE_RUN = r"\s+"
BYTES_PREFIX = r"^b\s+"
UNIT_SEPARATOR = "\x1f"
# Ends of dictionary entries and of their words; no token has such a character.
ENTRY_END, WORD_END = "\x1e", "\x1d"


def normalise(text: Column) -> Column:
    """Steps 1-6: the cleaned, lower-cased string before tokenising."""
    s = F.coalesce(text, F.lit("nan"))
    s = F.regexp_replace(s, NON_WORD, " ")
    s = F.regexp_replace(s, LONE_ASCII_LETTER, " ")
    s = F.regexp_replace(s, WHITESPACE_RUN, " ")
    s = F.regexp_replace(s, BYTES_PREFIX, "")
    return F.lower(s)


def split_words(text: Column) -> Column:
    """Step 7: split on spaces; empty tokens are dropped."""
    return F.filter(F.split(text, " "), lambda t: t != F.lit(""))


def string_array(values: Sequence[str]) -> Column:
    """An ``array<string>`` literal that keeps the given order.

    Values travel in one string that Spark splits once while planning, so a list
    of many thousand names does not slow the planner."""
    if not values:
        return F.array().cast("array<string>")
    if not any(UNIT_SEPARATOR in v for v in values):
        return F.split(F.lit(UNIT_SEPARATOR.join(values)), UNIT_SEPARATOR)
    return F.array(*[F.lit(v) for v in values])


def _groups(entries: Mapping[str, str]) -> tuple[Column, int]:
    """Entries (word to text) in short lists by the word's checksum, so that a lookup
    reads one list however long the dictionary is."""
    groups = [ENTRY_END] * max(1, len(entries) // 4)
    for word, entry in sorted(entries.items()):
        groups[zlib.crc32(word.encode()) % len(groups)] += entry + ENTRY_END
    return string_array(groups), len(groups)


def _group_of(word: Column, groups: Column, count: int) -> Column:
    return F.get(groups, (F.crc32(word.cast("binary")) % count).cast("int"))


def lemmatise(tokens: Column, lemmas: Mapping[str, str]) -> Column:
    """Step 8: replace each token found in ``lemmas``; others stay."""
    if not lemmas:
        return tokens
    groups, count = _groups({word: f"{word}{WORD_END}{lemma}" for word, lemma in lemmas.items()})

    def base_form(t: Column) -> Column:
        group, entry = _group_of(t, groups, count), F.concat(F.lit(ENTRY_END), t, F.lit(WORD_END))
        after = F.call_function("substring_index", group, entry, F.lit(-1))
        return F.when(F.contains(group, entry), F.substring_index(after, ENTRY_END, 1)).otherwise(t)

    return F.transform(tokens, base_form)


def drop_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Step 9: drop tokens equal to a stop word; order and repeats kept."""
    if not stop_words:
        return tokens
    groups, count = _groups({word: word for word in stop_words})
    return F.filter(tokens, lambda t: ~F.contains(_group_of(t, groups, count), F.concat(F.lit(ENTRY_END), t, F.lit(ENTRY_END))))


def clean_tokens(text: Column, lemmas: Mapping[str, str], stop_words: Sequence[str]) -> Column:
    """Steps 1-9: the final token list of a tag."""
    return drop_stop_words(lemmatise(split_words(normalise(text)), lemmas), stop_words)


def join_words(tokens: Column) -> Column:
    """Step 10."""
    return F.array_join(tokens, " ")


def split_pipe_list(value: Column) -> Column:
    """Split a ``a|b|c`` list on the literal pipe; empty items dropped, repeats
    kept once at their first place, case kept; null stays null."""
    items = F.split(value, r"[|]")
    return F.array_distinct(F.filter(items, lambda t: t != F.lit("")))
