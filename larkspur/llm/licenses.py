"""Detect licences by sentence matching, using only DataFrame functions (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the IDs of the known licence sentences they
match. The ID sequence is then matched against ordered rules. This ignores licences that are merely mentioned and
distinguishes variants that share most of their wording, such as the BSD family.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from larkspur.llm.documents import select_id_and_text
from larkspur.llm.license_rules import (
    CATEGORY_PATTERNS,
    LICENSE_KEYWORDS,
    FALLBACK_RULE,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LicenseRule,
)
from larkspur.plans.layout import spread

# A sentence ends at terminal punctuation (except in "v. 2.0"), at a line without words, before a line that starts a
# notice, or after a licence tag line. Other line breaks are not boundaries, since licence texts are usually wrapped.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)\s"
    r"|\n[^\n\p{L}\p{N}]{0,200}(?:\n|(?=SPDX-|Licen[sc]e:|©|Copyright (?:\d|\(|©)))"
    r"|\n(?<=(?:Identifier|Licen[sc]e):[^\n]{2,60}\n)"
)
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)"


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each document's `doc_id`, sorted `licenses`, most restrictive `category` and `sentence_ids` in text order.

    Texts are scanned in full, without a shuffle. Unrecognised sentences do not interrupt a rule match. Null texts,
    empty texts and texts without licence wording produce empty arrays and a null category. Rows with null or duplicate
    IDs are processed normally, and extra columns are ignored.
    """

    def has_keyword(text: Column) -> Column:
        return exists(
            array(lower(text)),
            lambda lowercased: reduce(or_, map(lowercased.contains, cues)),
        )

    def match_sentence_ids(sentence: Column) -> Column:
        return array_compact(
            array(
                *(
                    when(sentence.rlike(pattern), name)
                    for name, pattern in sentences.items()
                )
            )
        )

    candidates = F.filter(
        split(when(has_keyword(col("text")), col("text")).otherwise(""), _SENTENCE_END),
        has_keyword,
    )
    sentence_ids = flatten(
        transform(transform(candidates, _normalise_sentence), match_sentence_ids)
    )
    texts = spread(select_id_and_text(docs, id_column, text_column))
    # Using a generator (explode) stops the optimizer from inlining the expression everywhere its result is used.
    with_sentence_ids = texts.select(
        "doc_id", explode(array(sentence_ids)).alias("sentence_ids")
    )
    with_licenses = with_sentence_ids.withColumn(
        "licenses", explode(array(_match_rules(col("sentence_ids"), rules)))
    )
    return with_licenses.select(
        "doc_id",
        "licenses",
        _categorise_licenses(col("licenses")).alias("category"),
        "sentence_ids",
    )


def _normalise_sentence(sentence: Column) -> Column:
    replacements = {
        "©": " copyright ",
        _SEPARATOR_PATTERN: " ",
        " +": " ",
        **SPELLING_REPLACEMENTS,
    }
    return trim(
        reduce(
            lambda text, pair: regexp_replace(text, *pair),
            replacements.items(),
            lower(sentence),
        )
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the licences whose rules match. ID sequences are encoded as "<first><second>" for substring matching."""

    def encode_rule(rule: LicenseRule) -> str:
        return "".join(f"<{name}>" for name in rule.sentences)

    def make_state(remaining: Column, licenses: Column) -> Column:
        return struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            replace(acc["rest"], rule[1], lit("|")), array_append(acc["found"], rule[0])
        )
        return when(acc["rest"].contains(rule[1]), updated).otherwise(acc)

    def finish(acc: Column) -> Column:
        use_fallback = (size(acc["found"]) == 0) & acc["rest"].contains(
            encode_rule(FALLBACK_RULE)
        )
        licenses = sort_array(array_distinct(acc["found"]))
        return when(use_fallback, lit([FALLBACK_RULE.license])).otherwise(licenses)

    empty_array = array().cast("array<string>")
    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rule_table = lit([[rule.license, encode_rule(rule)] for rule in rules])
    return when(
        size(sentence_ids) > 0,
        aggregate(rule_table, make_state(encoded_ids, empty_array), apply_rule, finish),
    ).otherwise(empty_array)


def _categorise_licenses(licenses: Column) -> Column:
    def any_matches(pattern: str) -> Column:
        return exists(licenses, lambda name: name.rlike(pattern))

    return coalesce(
        *(
            when(any_matches(pattern), category)
            for category, pattern in CATEGORY_PATTERNS.items()
        )
    )
