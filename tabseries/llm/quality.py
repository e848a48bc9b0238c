"""Line-level quality filtering: drop low-quality lines, then reject documents that lost too much.

Everything is one column expression per document, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    element_at,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabseries.llm.expressions import (
    WORD,
    indices,
    let,
    find_all_matches,
    or_empty,
    total,
    with_struct_fields,
)

SYMBOL = r"[#*$%&|<>]"
# Punctuation inside a word (e.g. a URL or time) is not a terminator. Colons count only at line end.
SENTENCE_END = r"""[.!?…؟।]["'“”’«»)\]]*+(?!\S)|[。！？]["'”’」』）]*+|:\s*+\z"""
STACKED_PUNCTUATION = r"[!?]{2,}"
MENU_SEPARATOR = "[|»›·•>]"
REPEAT_WINDOW = 3

# Menu, pagination and share bar labels in English, German, French and Spanish.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "about",
    "about us",
    "contact",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
    "startseite",
    "menü",
    "suche",
    "über uns",
    "kontakt",
    "impressum",
    "anmelden",
    "weiter",
    "zurück",
    "nach oben",
    "weiterlesen",
    "teilen",
    "drucken",
    "accueil",
    "rechercher",
    "à propos",
    "se connecter",
    "suivant",
    "précédent",
    "haut de page",
    "lire la suite",
    "partager",
    "imprimer",
    "inicio",
    "menú",
    "buscar",
    "quiénes somos",
    "contacto",
    "iniciar sesión",
    "siguiente",
    "anterior",
    "volver arriba",
    "leer más",
    "compartir",
    "imprimir",
)

# Phrases from legal notices, consent banners and placeholder text, in the same languages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "public license",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "lizenziert unter",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "verwenden cookies",
    "verwendet cookies",
    "tous droits réservés",
    "conditions d'utilisation",
    "politique de confidentialité",
    "mentions légales",
    "utilisons des cookies",
    "utilise des cookies",
    "derechos reservados",
    "términos de uso",
    "política de privacidad",
    "aviso legal",
    "utilizamos cookies",
    "utiliza cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    Each non-blank line is flagged with the first rule that matches:

    - navigation: it consists only of one of `navigation_labels`, or two or more separators split
      it into entries of at most `menu_entry_words` words on average;
    - boilerplate: it duplicates an earlier line of more than `reply_words` words, or it contains
      one of `boilerplate_phrases`;
    - punctuation: more than `max_unfinished_share` of its characters follow its last sentence
      terminator, or it has two or more symbols or punctuation runs such as "!!", at a ratio above
      `max_symbols_per_word`.

    Every rule scans the full line, regardless of length.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    menu_entry_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    reply_words: int = 2
    max_unfinished_share: float = 1 / 3
    max_symbols_per_word: float = 0.25
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeated_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to every row.

    - `n_words`, `word_chars`, `n_symbols`: counts of words (split on ASCII whitespace), their code
      points, and characters matching `SYMBOL`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `base_failed`: the text has too few words, or too many repeated ones.
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: lines failing each rule.
    - `clean_text`: the remaining lines, including blank ones, unchanged and in order.
    - `lost_share`: characters in failed lines as a fraction of those in all non-blank lines.
    - `kept`: not `base_failed`, and `lost_share` is at most `rules.max_lost_share`.

    Rows are evaluated independently, so duplicate rows get identical results. A null or empty text
    has zero counts and an empty `clean_text`, and fails the minimum word count.
    """
    text = or_empty("text")
    parts = struct(
        _compute_text_metrics(text).alias("measures"),
        _evaluate_lines(text, rules).alias("lines"),
    )
    return with_struct_fields(
        docs, let(parts, lambda p: _evaluate_document(p["measures"], p["lines"], rules))
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with the input columns and `text` cleaned."""
    assessed = assess_quality(docs.select("text", struct("*").alias("row")), rules)
    cleaned_row = col("row").withField("text", col("clean_text"))
    return assessed.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def _evaluate_document(metrics: Column, lines: Column, rules: QualityRules) -> Column:
    def count_chars(condition: Callable[[Column], Column]) -> Column:
        return total(
            transform(F.filter(lines, condition), lambda line: length(line["text"]))
        )

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["failed"] == rule)).cast("long")

    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    too_repetitive = 100 * n_repeated > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    dropped_chars = count_chars(lambda line: line["failed"].isNotNull())
    dropped_ratio = dropped_chars / greatest(
        count_chars(lambda line: line["text"].rlike(WORD)), lit(1)
    )
    valid_lines = F.filter(lines, lambda line: line["failed"].isNull())
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return struct(
        *(metrics[name].alias(name) for name in metric_names),
        base_failed.alias("base_failed"),
        (~base_failed & (dropped_ratio <= rules.max_lost_share)).alias("kept"),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        dropped_ratio.alias("lost_share"),
        array_join(valid_lines["text"], "\n").alias("clean_text"),
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    """Return the lines in order, with `failed` set to the first violated rule or null."""

    def apply_rules(sorted_lines: Column) -> Column:
        def evaluate_line(line: Column, i: Column) -> Column:
            is_duplicate = line["text"].eqNullSafe(get(sorted_lines, i - 1)["text"])
            return struct(
                line["number"].alias("number"),
                line["text"].alias("text"),
                _failed_rule(line["text"], is_duplicate, rules).alias("failed"),
            )

        return sort_array(transform(sorted_lines, evaluate_line))

    numbered_lines = transform(
        split(text, "\n"), lambda line, i: struct(line.alias("text"), i.alias("number"))
    )
    return let(sort_array(numbered_lines), apply_rules)


def _failed_rule(line: Column, is_duplicate: Column, rules: QualityRules) -> Column:
    def count_matches(pattern: str) -> Column:
        return size(find_all_matches(line, pattern))

    def is_menu(n_separators: Column) -> Column:
        max_words = (n_separators + 1) * rules.menu_entry_words + n_separators
        return (n_separators >= 2) & (count_matches(WORD) <= max_words)

    def is_noisy(n_symbols: Column) -> Column:
        return (n_symbols >= 2) & (
            n_symbols > rules.max_symbols_per_word * count_matches(WORD)
        )

    def has_boilerplate(lowercase_line: Column) -> Column:
        phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
        return exists(phrases, lambda phrase: lowercase_line.contains(phrase))

    def trimmed_length(text: Column) -> Column:
        return length(btrim(text, lit(string.whitespace)))

    is_nav_label = line.rlike(_label_pattern(rules.navigation_labels))
    is_long_duplicate = is_duplicate & (count_matches(WORD) > rules.reply_words)
    trailing_chars = trimmed_length(element_at(split(line, SENTENCE_END), -1))
    max_trailing_chars = rules.max_unfinished_share * trimmed_length(line)
    is_unterminated = ~line.endswith(".") & (trailing_chars > max_trailing_chars)
    return (
        when(~line.rlike(WORD), lit(None).cast("string"))
        .when(is_nav_label | let(count_matches(MENU_SEPARATOR), is_menu), "navigation")
        .when(is_long_duplicate | let(lower(line), has_boilerplate), "boilerplate")
        .when(
            is_unterminated
            | let(count_matches(SYMBOL) + count_matches(STACKED_PUNCTUATION), is_noisy),
            "punctuation",
        )
    )


def _label_pattern(labels: tuple[str, ...]) -> str:
    """Build a regex matching a line that equals a label, ignoring case and non-alphanumerics."""
    non_alnum = r"[^\p{L}\p{N}]"
    alternatives = "|".join(
        f"{non_alnum}++".join(map(re.escape, label.split())) for label in labels
    )
    return rf"(?iu)\A{non_alnum}*+(?:{alternatives or '(?!)'}){non_alnum}*+\z"


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    n_dup_lines = let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(find_all_matches(text, SYMBOL)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(find_all_matches(text, WORD), build_metrics)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are matched by hash (packed into a long with the start index), then verified by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    packed_hashes = transform(
        indices(size(words) - (REPEAT_WINDOW - 1)),
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting must order the values by key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, i: Column) -> Column:
            prev_value = get(sorted_values, i - 1)
            next_value = get(sorted_values, i + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), filter_sorted)
