"""Detect licence statements with ordered signature rules, using only built-in DataFrame functions.

Text is tokenised into lower-case words. A rule's regular expression is evaluated only where its
keyword occurs, on a window sized for the longest rule, so the cost is nearly independent of the
number of rules. Overlapping matches are then resolved by priority and containment.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    nullif,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tillhouse.llm.frames import let, quoted
from tillhouse.llm.license_rules import MAX_PRIORITY, RULES, Rule

# Every ASCII character other than a digit or lower-case letter is a word delimiter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``matches`` (all matches), ``licenses`` (after resolving overlaps) and ``score``.

    Each match has zero-based word offsets ``start`` and ``end`` (exclusive), a ``rule`` index, a ``label``
    and a ``priority``. A match is superseded by an overlapping match of higher priority, or by a containing
    match of equal priority. If span and priority are both equal, the earlier rule takes precedence.

    ``score`` is the highest matched priority divided by ``MAX_PRIORITY``, or 0 if nothing matches,
    including for null or empty text. Each row is scanned independently and in full, without a shuffle,
    so ids may be null or duplicated.
    """
    lowercase_text = translate(
        coalesce(quoted(text_column), lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    scan_result = let(
        regexp_extract_all(lowercase_text, lit(WORD), 0),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            _find_matches(words, rules).alias("matches"),
        ),
    )
    added_columns = ("n_words", "matches", "licenses", "score")
    passthrough_columns = [
        quoted(name) for name in docs.columns if name.lower() not in added_columns
    ]
    # Use a generator so the scan is evaluated once, however often its fields are referenced.
    scanned_df = docs.select(*passthrough_columns, inline(array(scan_result)))
    top_priority = zeroifnull(array_max(col("matches")["priority"]))
    return scanned_df.withColumns(
        {
            "licenses": _filter_superseded_matches(col("matches"), rules),
            "score": top_priority / MAX_PRIORITY,
        }
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    rules_by_keyword = _rules_by_keyword(rules)

    def find_matches_at(start: Column) -> Column:
        def apply_rule(rule: Column, context: Column) -> Column:
            phrase = nullif(
                call_function("regexp_extract", context, rule["pattern"], lit(0)),
                lit(""),
            )
            end = start + array_size(split(phrase, " "))
            fields = (rule[name].alias(name) for name in ("rule", "label", "priority"))
            return struct(start.alias("start"), end.alias("end"), *fields)

        context = array_join(F.slice(words, start + 1, _max_words(rules)), " ")
        candidates = let(
            context,
            lambda text: transform(
                rules_by_keyword[words[start]], lambda rule: apply_rule(rule, text)
            ),
        )
        return F.filter(candidates, lambda match: match["end"].isNotNull())

    keywords = sorted({rule.keyword for rule in rules})
    keyword_positions = array_compact(
        transform(words, lambda word, index: when(word.isin(keywords), index))
    )
    return flatten(transform(keyword_positions, find_matches_at))


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    """Build a map literal from each keyword to its rules, preserving rule order."""
    entries = defaultdict(list)
    for index, rule in enumerate(rules):
        fields = f"'rule', {index}, 'label', {_sql_string_literal(rule.label)}, 'priority', {rule.priority}"
        anchored_pattern = _sql_string_literal(f"^(?:{rule.pattern})(?![^ ])")
        entries[rule.keyword].append(
            f"named_struct({fields}, 'pattern', {anchored_pattern})"
        )
    pairs = (
        f"{_sql_string_literal(keyword)}, array({', '.join(structs)})"
        for keyword, structs in entries.items()
    )
    return expr(f"map({', '.join(pairs)})")


def _max_words(rules: Sequence[Rule]) -> int:
    return max(rule.max_words for rule in rules)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _filter_superseded_matches(matches: Column, rules: Sequence[Rule]) -> Column:
    # Matches are sorted by start offset, so overlapping matches are at most this far apart in the array.
    search_radius = _max_words(rules) * max(
        Counter(rule.keyword for rule in rules).values()
    )

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        wins_tie = (other["end"] - other["start"] > match["end"] - match["start"]) | (
            other["rule"] < match["rule"]
        )
        higher_priority = other["priority"] > match["priority"]
        same_priority = other["priority"] == match["priority"]
        return overlaps & (higher_priority | same_priority & contains & wins_tie)

    def should_keep(match: Column, index: Column) -> Column:
        nearby_matches = F.slice(
            matches, greatest(index - search_radius, lit(0)) + 1, 2 * search_radius + 1
        )
        return ~exists(nearby_matches, lambda other: supersedes(other, match))

    return F.filter(matches, should_keep)
