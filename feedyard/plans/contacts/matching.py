"""Fuzzy-match untagged contacts to employees, so that they can be tagged before a sync duplicates them.

Names are compared in several *forms*, from the exact text down to the last name alone, and the strictest form
in which a contact matches any employee is used. Each form is an equi-join on short keys. A name has dozens of
keys, so only numeric contact and employee ids are shuffled with them, and the text columns are joined back at the end.

Tagged contacts serve as labelled data for learning stopwords (words people add to a name, such as "work") and the
confidence of each form. Each one provides the strictest form in which it matches its own employee, and the strictest
in which it matches someone else by chance, as a non-employee's name would.
A form's confidence reflects how far its match rate among untagged contacts exceeds that chance rate.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import full_name, is_non_empty, match_key
from feedyard.operators.lookup import (
    anti_join,
    semi_join,
    lookup_join,
    force_sort_merge_join,
)
from feedyard.operators.reshape import union_with_label, with_pushdown_barrier
from feedyard.operators.versions import latest_per_key
from feedyard.plans.contacts.documents import GUID_TAG
from feedyard.plans.contacts.tags import profile_id, tag_values
from feedyard.session import materialize

NAME_FORMS = (
    "exact",
    "folded",
    "reordered",
    "first_and_last",
    "one_typo",
    "initial_and_last",
    "last_only",
)
MIN_CONFIDENCE = 0.8
PRIOR_MATCH_COUNT = 4

# A word counts as a stopword once it has been added to the names of this many employees.
MIN_STOPWORD_OCCURRENCES = 5

# The hash comes first because sorting is fast only if the leading column has high cardinality.
_NAME_KEY = ("key", "form")

# Translation table from Latin letters to their lower-case base letters, without diacritics.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x41, 0x180)) if letter.isalpha()
)
_FOLDED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter.lower())[0] for letter in _LATIN_LETTERS
)


def match_untagged_contacts(
    contacts: DataFrame,
    staff: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    order: Sequence[str] = ("page_id", "entry_no"),
) -> DataFrame:
    """Return one row per contact without a GUID tag, with its most likely employee match.

    ``evidence`` is the name form that matched, or ``miskeyed_tag`` if a tag such as ``guid`` identifies an
    employee. ``finding`` is ``proposed``, ``uncertain`` (below ``min_confidence``), ``ambiguous`` (several
    employees match equally well) or ``no_match``. Only the first two include an employee. A contact that appears
    more than once uses its latest non-empty name by ``order``.
    """
    joined_name = full_name(F.col("first_name"), F.col("last_name"))
    latest_staff = latest_per_key(staff.dropna(subset="id"), ["id"], ["row_no"]).select(
        F.col("id").alias("profile_id"),
        F.when(is_non_empty(F.col("full_name")), F.col("full_name"))
        .otherwise(joined_name)
        .alias("full_name"),
    )
    employees = _with_stable_row_id(latest_staff, "employee")
    joined = lookup_join(
        _consolidate_contacts(contacts, order),
        force_sort_merge_join(employees),
        ["profile_id"],
    )
    indexed = _with_stable_row_id(
        joined.drop("profile_id").withColumnRenamed("employee", "tagged_employee"),
        "contact",
    )
    candidates = materialize(
        _match_candidates(
            indexed, employees, materialize(_learn_stopwords(indexed, employees))
        )
    )

    has_tag_match = F.col("tagged_employee").isNotNull()
    matches = lookup_join(
        candidates.where(~F.col("is_tagged")),
        _estimate_form_confidence(candidates),
        ["form"],
    ).select(
        "resource_name",
        "display_name",
        F.coalesce("tagged_employee", "candidate").alias("employee"),
        F.when(has_tag_match, "miskeyed_tag")
        .otherwise(F.get(F.lit(list(NAME_FORMS)), "form"))
        .alias("evidence"),
        F.when(has_tag_match, 1.0)
        .when(F.col("candidate").isNotNull(), F.col("confidence"))
        .alias("confidence"),
    )
    finding = (
        F.when(F.col("evidence").isNull(), "no_match")
        .when(F.col("profile_id").isNull(), "ambiguous")
        .when(F.col("confidence") < min_confidence, "uncertain")
        .otherwise("proposed")
    )
    return lookup_join(matches, force_sort_merge_join(employees), ["employee"]).select(
        "resource_name",
        "display_name",
        "profile_id",
        "full_name",
        "evidence",
        "confidence",
        finding.alias("finding"),
    )


def _with_stable_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id. The result is materialized so that every downstream read sees the same ids."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _consolidate_contacts(contacts: DataFrame, order: Sequence[str]) -> DataFrame:
    """Aggregate to one row per contact: its latest name, whether it is tagged, and its tags' profile id if unique."""
    guid_values = F.filter(
        "user_defined", lambda tag: match_key(tag["key"]) == GUID_TAG.lower()
    )["value"]
    profile_ids = F.transform(guid_values, profile_id)
    name_order = F.when(is_non_empty(F.col("display_name")), F.struct(*order))
    return contacts.groupBy("resource_name").agg(
        F.max_by("display_name", name_order).alias("display_name"),
        F.max(F.array_max(tag_values())).isNotNull().alias("is_tagged"),
        _value_if_equal(
            F.min(F.array_min(profile_ids)), F.max(F.array_max(profile_ids))
        ).alias("profile_id"),
    )


def _learn_stopwords(contacts: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the extra words found in several employees' contact names that are not part of any employee's name."""
    employee_words = _words(F.col("full_name"))
    extra_word = F.explode(
        F.array_except(_words(F.col("display_name")), employee_words)
    ).alias("word")
    occurrences = (
        contacts.dropna(subset="tagged_employee")
        .select("tagged_employee", extra_word)
        .distinct()
    )
    frequent = (
        occurrences.where(F.length("word") > 1)
        .groupBy("word")
        .count()
        .where(F.col("count") >= MIN_STOPWORD_OCCURRENCES)
    )
    name_words = employees.select(F.explode(employee_words).alias("word"))
    return anti_join(frequent, force_sort_merge_join(name_words), ["word"]).select(
        "word"
    )


def _with_stopwords(contacts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add a ``remarks`` array of the ``stopwords`` that occur in each contact's name."""
    words = contacts.select(
        "contact", F.explode(_words(F.col("display_name"))).alias("word")
    )
    matched = (
        semi_join(words, stopwords, ["word"])
        .groupBy("contact")
        .agg(F.collect_set("word").alias("remarks"))
    )
    return lookup_join(
        contacts, force_sort_merge_join(matched), ["contact"]
    ).withColumn("remarks", F.coalesce("remarks", F.array()))


def _match_candidates(
    contacts: DataFrame, employees: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Find the strictest form in which each contact matches its own employee (``own_form``) and any other (``form``).

    ``candidate`` is the employee matched in ``form``, if there is exactly one. Each key keeps only its
    minimum and maximum employee id, so common names do not cause join fan-out.
    """
    # Use inline_outer: for a plain inline, Spark inserts a filter that computes the keys a second time.
    employee_keys = (
        _with_name_keys(employees, "full_name", "keys")
        .select("employee", F.inline_outer("keys"))
        .groupBy(*_NAME_KEY)
        .agg(F.min("employee").alias("lowest"), F.max("employee").alias("highest"))
    )
    keyed_contacts = _with_name_keys(
        _with_stopwords(contacts, stopwords),
        "display_name",
        "keys",
        "remarks",
        any_order=True,
    )
    contact_keys = keyed_contacts.select(
        "contact", "tagged_employee", F.inline_outer("keys")
    )

    form, lowest, highest, employee = map(
        F.col, ("form", "lowest", "highest", "tagged_employee")
    )
    best_min = F.min(F.struct(form, lowest))
    best_max = F.max(F.struct(-form, highest))
    other_matches = (
        lookup_join(
            contact_keys, force_sort_merge_join(employee_keys), _NAME_KEY, "inner"
        )
        .where(employee.isNull() | (lowest != employee) | (highest != employee))
        .groupBy("contact")
        .agg(
            best_min["form"].alias("form"),
            _value_if_equal(best_min["lowest"], best_max["highest"]).alias("candidate"),
        )
    )
    own_form = F.array_min(F.array_intersect("keys", "own_keys")["form"]).alias(
        "own_form"
    )
    own_matches = _with_name_keys(keyed_contacts, "full_name", "own_keys").select(
        "contact",
        "resource_name",
        "display_name",
        "is_tagged",
        "tagged_employee",
        own_form,
    )
    return lookup_join(
        own_matches, force_sort_merge_join(other_matches), ["contact"]
    ).drop("contact")


def _estimate_form_confidence(candidates: DataFrame) -> DataFrame:
    """Estimate, per form, the fraction of untagged contacts' matches that are true positives.

    Matches in excess of the chance rate count as true. That fraction is smoothed towards the form's precision
    on tagged contacts, which is weighted by its number of true matches there plus ``PRIOR_MATCH_COUNT``.
    """
    labelled = candidates.where(
        F.col("is_tagged") & F.col("tagged_employee").isNotNull()
    )
    unlabelled = candidates.where(
        ~F.col("is_tagged") & F.col("tagged_employee").isNull()
    )
    matches_by_kind = {
        "own": labelled.select(F.col("own_form").alias("form")),
        "chance": labelled.select("form"),
        "unknown": unlabelled.select("form"),
    }
    true_count, false_count, observed = (
        F.count_if(F.col("kind") == kind) for kind in matches_by_kind
    )
    expected_false = (false_count + 1) * unlabelled.count() / (labelled.count() + 1)
    precision = (true_count + 1) / (true_count + false_count + 2)
    weight = true_count + PRIOR_MATCH_COUNT
    confidence = (
        F.greatest(observed - expected_false, F.lit(0)) + weight * precision
    ) / (observed + weight)
    return (
        union_with_label(matches_by_kind, "kind")
        .groupBy("form")
        .agg(confidence.alias("confidence"))
    )


def _words(name: Column) -> Column:
    normalized = F.regexp_replace(
        F.translate(name, _LATIN_LETTERS, _FOLDED_LETTERS), r"['’\-\p{M}]", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)


def _with_name_keys(
    df: DataFrame,
    column: str,
    name: str,
    stopwords_column: str | None = None,
    *,
    any_order: bool = False
) -> DataFrame:
    """Add a name's join keys as an array of ``form`` index and hashed ``key``; null for a name without letters.

    Words listed in ``stopwords_column`` are removed first. With ``any_order``, the fuzzy forms also get keys for the
    words in reverse order.
    """

    def build_key(form: str, text: Column) -> Column:
        return F.struct(
            F.lit(NAME_FORMS.index(form)).alias("form"), F.xxhash64(text).alias("key")
        )

    def build_fuzzy_keys(words: Column) -> Column:
        first = F.get(words, 0)
        last = F.try_element_at(words, F.lit(-1))
        letters = F.array_join(words, "")
        word_keys = F.array(
            build_key("first_and_last", full_name(first, last)),
            build_key("initial_and_last", full_name(F.substring(first, 1, 1), last)),
            build_key("last_only", last),
        )
        # Symmetric delete: names one typo apart become equal once at most one letter is dropped from each.
        positions = F.sequence(F.lit(1), F.length(letters) + 1)
        return F.concat(
            word_keys,
            F.transform(
                positions,
                lambda pos: build_key(
                    "one_typo", F.overlay(letters, F.lit(""), pos, 1)
                ),
            ),
        )

    words = F.col("_words")
    strict_keys = F.array(
        build_key("exact", F.col(column)),
        build_key("folded", F.array_join(words, "")),
        build_key("reordered", F.sort_array(words)),
    )
    keys = F.concat(
        strict_keys,
        *map(build_fuzzy_keys, [words, F.reverse(words)] if any_order else [words])
    )
    all_words = _words(F.col(column))
    filtered_words = (
        F.filter(all_words, lambda word: ~F.array_contains(stopwords_column, word))
        if stopwords_column
        else all_words
    )
    tokenized = with_pushdown_barrier(df, {"_words": filtered_words})
    return tokenized.withColumn(name, F.when(F.array_size(words) > 0, keys)).drop(
        "_words"
    )


def _value_if_equal(one: Column, other: Column) -> Column:
    return F.when(one == other, one)
