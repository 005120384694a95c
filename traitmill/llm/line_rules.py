"""Line-level cleaning: remove non-prose lines, then filter documents by how much was removed.

All logic uses built-in per-row expressions, so it runs as a scan with no Python UDFs or shuffles.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from traitmill.llm.documents import select_id_and_text, unique_column_name

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEATED_PUNCTUATION_PATTERN = "[!?][!?]"
# Sentence-ending punctuation in Latin, Arabic, Devanagari or CJK text, plus any closing quotes.
_SENTENCE_END_PATTERN = r"""(?:[.!?…؟।]["'”’»)\]]*+(?=\s|$)|[。！？][」』”）]*+)"""
_MENU_SEPARATOR_PATTERN = " [|>›·•] "
_SPECIAL_CHAR_PATTERN = "[#*$%&|<>!?›·•]"
# Common link and button labels, followed by site boilerplate phrases, all in lowercase.
_MENU_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
_BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_LOW_32_MASK = 2**32 - 1
_RULE_NAMES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Configuration for the line-level and document-level quality filters.

    A non-blank line is removed by the first rule that matches:

    - navigation: it is one of the `menu_labels`, or two or more separators split it into items of
      at most `menu_item_chars` characters on average;
    - boilerplate: it contains one of the `notices` and has at most `notice_chars` characters, so
      that longer paragraphs that merely mention one are kept;
    - punctuation: more than `max_symbol_share` of it is symbols or repeated `!` and `?`, or less
      than half of it is in complete sentences.

    A document is rejected if it has fewer than `min_words` words, more than `max_repeat_percent` of
    its words in repeated trigrams, or more than `max_lost_share` of its characters in removed lines.
    """

    menu_labels: tuple[str, ...] = _MENU_LABELS
    menu_item_chars: int = 30
    notices: tuple[str, ...] = _BOILERPLATE_PHRASES
    notice_chars: int = 200
    max_symbol_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return `doc_id`, quality metrics, the `kept` flag and `clean_text` for each input row.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    one) and `n_repeat_words` describe the original text; `base_failed` is true if these alone
    reject it. `n_<rule>_lines` and `lost_share` describe what was removed. Blank lines are kept.

    Null text is treated as empty and rejected. Rows are evaluated independently, so null and
    duplicate IDs pass through. Other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", inline(array(_build_report(col("text"), rules)))
    )


def filter_clean_documents(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return the rows that pass `clean_lines`, with `text` cleaned and all columns retained.

    If present, `n_chars` is updated to the length of the cleaned text.
    """
    report_col = unique_column_name(docs, "report")
    # Emit the report from a generator so that filter pushdown does not compute it a second time.
    with_report = docs.withColumn(
        report_col, explode(array(_build_report(col("text"), rules)))
    )
    cleaned = with_report.filter(col(report_col)["kept"]).withColumn(
        "text", col(report_col)["clean_text"]
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.drop(report_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` uses it repeatedly or inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _build_report(text: Column, rules: LineRules) -> Column:
    text = coalesce(text.cast("string"), lit(""))

    def compute_metrics(lines: Column) -> Column:
        labelled_lines = transform(
            lines,
            lambda line: struct(
                line.alias("line"), _failed_rule(line, rules).alias("rule")
            ),
        )
        return struct(
            _let(_split_words(text), _word_counts).alias("words"),
            _let(F.filter(lines, _has_word), _count_duplicates).alias("n_dup_lines"),
            labelled_lines.alias("lines"),
        )

    def evaluate_document(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        n_words = words["n_words"]
        n_repeat_words = words["n_repeat_words"]
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        removed_ratio = F.length(array_join(failed["line"], "\n")) / greatest(
            F.length(text), lit(1)
        )
        is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        return struct(
            n_words.alias("n_words"),
            words["word_chars"].alias("word_chars"),
            _count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            metrics["n_dup_lines"].alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_ratio <= rules.max_lost_share)).alias("kept"),
            *(
                _count_equal(lines["rule"], rule).alias(f"n_{rule}_lines")
                for rule in _RULE_NAMES
            ),
            removed_ratio.alias("lost_share"),
            array_join(passed["line"], "\n").alias("clean_text"),
        )

    return _let(_let(split(text, "\n"), compute_metrics), evaluate_document)


def _failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""

    def evaluate_line(length: Column) -> Column:
        # Fast path: most text is in long, plain paragraphs, which need only one regex check.
        is_long = length > max(rules.notice_chars, rules.menu_item_chars)
        is_plain = is_long & line.endswith(".") & ~line.rlike(_SPECIAL_CHAR_PATTERN)
        return when(
            ~is_plain & _has_word(line), _first_failed_rule(line, length, rules)
        )

    return _let(F.length(line), evaluate_line)


def _first_failed_rule(line: Column, length: Column, rules: LineRules) -> Column:
    is_menu = _let(
        _count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n: (n >= 2) & (length <= rules.menu_item_chars * (n + 1)),
    )
    label = lower(btrim(line, lit(_WHITE_SPACE + ".!…«»<>")))
    is_label = (length <= rules.menu_item_chars) & label.isin(*rules.menu_labels)
    is_boilerplate = (length <= rules.notice_chars) & _let(
        lower(line),
        lambda lowercased: exists(
            lit(list(rules.notices)), lambda phrase: lowercased.contains(phrase)
        ),
    )
    n_symbols = _count_matches(line, _SYMBOL_PATTERN) + 2 * _count_matches(
        line, _REPEATED_PUNCTUATION_PATTERN
    )
    sentence_chars = F.length(
        regexp_extract(line, f"(?s)^.*{_SENTENCE_END_PATTERN}", 0)
    )
    is_fragment = ~line.endswith(".") & (2 * sentence_chars < length)
    return (
        when(is_menu | is_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            (n_symbols > rules.max_symbol_share * length) | is_fragment, "punctuation"
        )
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _word_counts(words: Column) -> Column:
    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    candidates = sort_array(transform(_candidate_trigram_starts(words), build_trigram))
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        _let(_let(candidates, _repeated_trigram_starts), _count_covered_words).alias(
            "n_repeat_words"
        ),
    )


def _candidate_trigram_starts(words: Column) -> Column:
    """Return the start indices of trigrams that share a hash with another trigram.

    Only these candidates are compared by text. The hash and index are packed into one long, which
    sorts many times faster than a struct, and the lambdas that run on every word are kept short.
    """

    def pack_hash_and_start(third_word: Column, i: Column) -> Column:
        return shiftleft(xxhash64(words[i], words[i + 1], third_word), 32) + i

    def pack_matching_starts(left: Column, right: Column) -> Column:
        same_hash = shiftright(left.bitwiseXOR(right), 32) == 0
        return when(
            same_hash, shiftleft(left, 32) + right.bitwiseAND(_LOW_32_MASK)
        ).otherwise(-1)

    def find_matching_pairs(ordered: Column) -> Column:
        return array_remove(
            zip_with(ordered, _drop_first(ordered, 1), pack_matching_starts), -1
        )

    def unpack_starts(pairs: Column) -> Column:
        return array_union(
            transform(pairs, lambda pair: shiftright(pair, 32).cast("int")),
            transform(pairs, lambda pair: pair.bitwiseAND(_LOW_32_MASK).cast("int")),
        )

    return _let(
        _let(
            sort_array(transform(_drop_first(words, 2), pack_hash_and_start)),
            find_matching_pairs,
        ),
        unpack_starts,
    )


def _repeated_trigram_starts(ordered: Column) -> Column:
    """Return the ascending start indices of duplicates in a sorted array of trigrams."""

    def is_repeated(trigram: Column, i: Column) -> Column:
        prev_trigram = get(ordered, i - 1)
        next_trigram = get(ordered, i + 1)
        return trigram["words"].isin(prev_trigram["words"], next_trigram["words"])

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
    )
    return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(_WHITE_SPACE)) != ""


def _count_duplicates(values: Column) -> Column:
    return (size(values) - size(array_distinct(values))).cast("long")


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")
