"""Unsupervised probabilistic record linkage for detecting duplicate patients.

Implements the Fellegi and Sunter (1969) model, fitted by expectation-maximisation (EM) with
Winkler's three latent classes: match, same household and non-match. The household class prevents
false matches between relatives who share a family name, city and phone. Agreement is weighted by
value frequency, so common values such as a placeholder phone number carry little evidence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    get,
    lead,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_replace,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from wardmart.functions.text import empty_to_null
from wardmart.operators.bags import union_tables
from wardmart.parallel import run_concurrently
from wardmart.plans.identity import (
    CONTACT_COLUMNS,
    MAX_NAME_EDITS,
    find_similar_name_pairs,
)
from wardmart.scratch import ScratchSpace

OUTCOMES = ("SAME", "SIMILAR", "DIFFERENT", "MISSING")
# Placeholder entered at registration when the birth date is unknown. No living patient has it.
UNKNOWN_BIRTH_DATE = "1900-01-01"
EM_STEPS = 50

# Prior probabilities of SAME, SIMILAR and DIFFERENT per field, for the match and household classes.
# EM is initialised from these priors and weights them as PRIOR_WEIGHT observed pairs.
_PRIORS = {
    "name": ((0.70, 0.28, 0.02), (0.01, 0.02, 0.97)),
    "dob": ((0.95, 0.04, 0.01), (0.01, 0.01, 0.98)),
    "phone": ((0.50, 0.01, 0.49), (0.90, 0.01, 0.09)),
    "email": ((0.40, 0.05, 0.55), (0.10, 0.01, 0.89)),
    "city": ((0.90, 0.02, 0.08), (0.90, 0.02, 0.08)),
}
PRIOR_WEIGHT = 20
FIELDS = tuple(_PRIORS)

_AGREEMENT_COLUMNS = [f"{field}_agreement" for field in FIELDS]
_RECORDS_PER_SAMPLE = 1_000
_NON_MATCH_CLASS = 2


def match_scores(
    patients_master: DataFrame, scratch: ScratchSpace, household_size: int = 50
) -> DataFrame:
    """Return candidate id pairs for review, with per-field agreement and ``match_probability``.

    A pair is a candidate if it has similar names and shares a birth date, phone or email of any
    frequency. It is also a candidate, regardless of names, if it shares a phone or email used by
    at most ``household_size`` patients.
    """
    patients = scratch.pin(_normalize_match_fields(patients_master))
    field_values = patients.unpivot(
        ["patient_id", col("name").alias("called")], FIELDS, "kind", "value"
    )
    value_counts = scratch.pin(
        field_values.dropna(subset=["value"]).groupBy("kind", "value").count()
    )
    field_values = scratch.pin(
        field_values.join(value_counts.filter("count > 1"), ["kind", "value"])
    )
    num_patients = patients.count()
    comparisons, random_patterns = run_concurrently(
        scratch.spark,
        lambda: scratch.pin(
            _compare_pairs(
                _generate_candidate_pairs(
                    patients, field_values, household_size, scratch
                )
            )
        ),
        lambda: _count_agreement_patterns(
            _compare_pairs(_sample_random_pairs(patients, num_patients))
        ),
    )
    total_pairs = num_patients * (num_patients - 1) / 2
    class_sizes, rates = fit_latent_classes(
        _count_agreement_patterns(comparisons), random_patterns, total_pairs
    )

    def weighted_likelihood(class_index: int) -> Column:
        product = lit(float(class_sizes[class_index]))
        for field, agreement, field_rates in zip(
            FIELDS, _AGREEMENT_COLUMNS, rates[class_index], strict=True
        ):
            rate = get(lit(field_rates.tolist()), _outcome_index(agreement))
            if class_index == _NON_MATCH_CLASS:
                value_frequency = try_element_at("holders", lit(field)) / max(
                    num_patients, 1
                )
                rate = when(col(agreement) == "SAME", value_frequency).otherwise(rate)
            product *= rate
        return product

    match_score, household_score, non_match_score = map(weighted_likelihood, range(3))
    probability = match_score / (match_score + household_score + non_match_score)
    return comparisons.withColumn("match_probability", probability).drop("holders")


def fit_latent_classes(
    candidate_patterns: np.ndarray, random_patterns: np.ndarray, total_pairs: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each class's pair count and per-field outcome rates using EM.

    Both input arrays have one row per agreement pattern (at most 4^5), with the pair count in the
    last column. Nearly all pairs are non-matches, so their rates are estimated from random pairs
    and only the other two classes are fitted. MISSING is uninformative and always has rate 1.
    """

    def estimate_rates(
        patterns: np.ndarray, weights: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        one_hot = patterns[:, :-1, None] == np.arange(len(OUTCOMES) - 1)
        counts = prior + np.tensordot(weights, one_hot, axes=1)
        return np.column_stack(
            [counts / counts.sum(axis=1, keepdims=True), np.ones(len(FIELDS))]
        )

    prior_counts = PRIOR_WEIGHT * np.array(list(_PRIORS.values())).swapaxes(0, 1)
    non_match_rates = estimate_rates(
        random_patterns, random_patterns[:, -1], prior=np.array(0.5)
    )
    outcomes = candidate_patterns[:, :-1]
    pair_counts = candidate_patterns[:, -1]
    expected_counts = np.zeros((2, len(pair_counts)))
    class_sizes = np.array(
        [pair_counts.sum() / 2 + 1, pair_counts.sum() / 2 + 1, total_pairs]
    )
    for _ in range(EM_STEPS):
        fitted_rates = (
            estimate_rates(candidate_patterns, expected_counts[k], prior_counts[k])
            for k in range(2)
        )
        rates = np.stack([*fitted_rates, non_match_rates])
        class_scores = class_sizes[:, None] * rates[
            :, np.arange(len(FIELDS)), outcomes
        ].prod(axis=2)
        expected_counts = (pair_counts * class_scores / class_scores.sum(axis=0))[:2]
        class_sizes[:2] = expected_counts.sum(axis=1) + 1
    return class_sizes, rates


def _normalize_match_fields(patients_master: DataFrame) -> DataFrame:
    """Select the match fields as strings, normalising names and setting unknown values to null."""
    given_name_first = regexp_replace(
        lower("full_name"), r"\A([^,]*),([^,]*)\z", "$2 $1"
    )
    without_nickname = regexp_replace(given_name_first, r'"[^"]*"', " ")
    name = trim(regexp_replace(without_nickname, r"[\s\p{Z}]+", " "))
    dob = nullif(col("dob").cast("string"), lit(UNKNOWN_BIRTH_DATE))
    return patients_master.withColumns({"name": name, "dob": dob}).select(
        "patient_id", *(empty_to_null(col(field)).alias(field) for field in FIELDS)
    )


def _generate_candidate_pairs(
    patients: DataFrame,
    shared_values: DataFrame,
    household_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return record pairs ``a`` and ``b``, with counts of a's shared values in ``holders``."""
    blocking_values = shared_values.filter(col("kind").isin("dob", *CONTACT_COLUMNS))
    in_household = col("kind").isin(*CONTACT_COLUMNS) & (col("count") <= household_size)
    # Blank out the name so that all patients sharing a household contact pair up.
    blocks = union_tables(
        [
            blocking_values,
            shared_values.filter(in_household).withColumn("called", lit("")),
        ]
    ).dropna()
    pairs = find_similar_name_pairs(
        blocks.withColumnRenamed("called", "name"), ["kind", "value"], scratch
    )
    value_counts = shared_values.groupBy("patient_id").agg(
        map_from_entries(collect_list(struct("kind", "count")))
    )
    records = patients.select("patient_id", struct("patient_id", *FIELDS))
    return (
        pairs.select("patient_id_a", "patient_id_b")
        .toDF("id_a", "id_b")
        .filter("id_a != id_b")
        .distinct()
        .join(records.toDF("id_a", "a"), "id_a")
        .join(value_counts.toDF("id_a", "holders"), "id_a")
        .join(records.toDF("id_b", "b"), "id_b")
        .select("a", "b", "holders")
    )


def _sample_random_pairs(patients: DataFrame, num_patients: int) -> DataFrame:
    """Pair each record with the next in hash order, giving roughly one random pair per record."""
    id_hash = xxhash64("patient_id")
    window = Window.partitionBy(
        pmod(id_hash, num_patients // _RECORDS_PER_SAMPLE + 1)
    ).orderBy(id_hash)
    record = struct("patient_id", *FIELDS)
    return patients.select(record.alias("a"), lead(record).over(window).alias("b"))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    def compare_field(field: str) -> Column:
        max_edits = MAX_NAME_EDITS if field == "name" else 1
        distance = levenshtein(f"a.{field}", f"b.{field}", max_edits)
        return (
            when(distance == 0, "SAME")
            .when(distance > 0, "SIMILAR")
            .when(distance < 0, "DIFFERENT")
            .otherwise("MISSING")
        )

    id_columns = {f"patient_id_{side}": col(f"{side}.patient_id") for side in "ab"}
    return pairs.withColumns(
        id_columns | dict(zip(_AGREEMENT_COLUMNS, map(compare_field, FIELDS)))
    ).drop("a", "b")


def _outcome_index(agreement: str) -> Column:
    return (array_position(lit(list(OUTCOMES)), col(agreement)) - 1).cast("int")


def _count_agreement_patterns(comparisons: DataFrame) -> np.ndarray:
    patterns = (
        comparisons.groupBy(*map(_outcome_index, _AGREEMENT_COLUMNS)).count().collect()
    )
    return np.array(patterns, dtype=np.int64).reshape(-1, len(FIELDS) + 1)
