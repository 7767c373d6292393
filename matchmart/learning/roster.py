"""Resolve each scoresheet name to at most one person using the trained name matcher.

Phonetic matching links a name to every similar-sounding teammate. This module instead generates
candidates with a few selective equi-joins, scores them with the matcher and any manual review
verdicts, and selects the best match.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    sequence,
    signum,
    size,
    struct,
    when,
)

from matchmart.functions.names import without_marker
from matchmart.learning.name_matcher import PersonDirectory, learn_log_odds
from matchmart.learning.spellings import letters, plain, surname
from matchmart.operators.edits import join_one_edit_apart
from matchmart.operators.joins import (
    join_skewed,
    union_by_name,
    explode_join_keys,
    semi_join,
)
from matchmart.operators.ranking import rank_in_group
from matchmart.people.resolution import NAME
from matchmart.people.scoresheets import get_scoresheet_names
from matchmart.storage.scratch import materialize

PAIR_KEY = [*NAME, "person_id"]
# About 1 in 50 manual review verdicts is wrong, so a verdict carries odds of 49:1.
VERDICT_LOG_ODDS = math.log(49)
# Leading uppercase initials followed by a word with a lowercase letter, e.g. 'J.P. Roe'.
INITIALS = r"\A((?:\p{Lu}++[. ]++)++)\p{Lu}?\p{Ll}"


def _build_name_blocking_keys(normalized_names: DataFrame) -> DataFrame:
    """Build two blocking keys per name: the full spelling, and initials plus surname.

    'JP Roe' yields both initials. 'Jonny Roe' and 'JP ROE' (where 'JP' could be a given name)
    yield only the first.
    """
    explicit_initials = regexp_extract("player_name", INITIALS, 1)
    initials = coalesce(letters(plain(explicit_initials)), col("written").substr(1, 1))
    keys = array(letters("written"), letters(concat(initials, surname("written"))))
    return explode_join_keys(normalized_names, keys, "lookup")


def _build_member_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Build two blocking keys per spelling: the full spelling, and first initial plus surname."""
    short_name = concat(col("spelling").substr(1, 1), surname("spelling"))
    return explode_join_keys(
        spellings, array(letters("spelling"), letters(short_name)), "known"
    )


def _match_club_members(normalized_names: DataFrame, spellings: DataFrame) -> DataFrame:
    """Match each name to members of its club with a blocking key at most one edit away."""
    name_keys = materialize(_build_name_blocking_keys(normalized_names))
    keyed_members = _build_member_blocking_keys(
        semi_join(spellings, name_keys, ["club"])
    )
    member_keys = materialize(
        keyed_members.select("club", "known", "person_id").distinct()
    )

    lookup_keys = name_keys.select("club", "lookup")
    known_keys = member_keys.select("club", "known").distinct()
    key_matches = union_by_name(
        known_keys.withColumn("lookup", col("known")),
        join_one_edit_apart(
            lookup_keys.distinct(), known_keys, "lookup", "known", on=["club"]
        ),
    )
    return name_keys.join(key_matches, ["club", "lookup"]).join(
        member_keys, ["club", "known"]
    )


def _find_exact_matches(
    normalized_names: DataFrame, directory: PersonDirectory
) -> DataFrame:
    """Find people, regardless of club, whose spelling equals ``written``, in tie-break order."""
    spellings = directory.every_spelling.withColumnRenamed("spelling", "written")
    exact_matches = semi_join(
        spellings, normalized_names.filter(isnotnull(letters("written"))), ["written"]
    )
    with_profiles = join_skewed(
        exact_matches, directory.people.select("person_id", "filled"), ["person_id"]
    )
    return materialize(
        rank_in_group(with_profiles, ["written"], [desc("filled"), "person_id"])
    )


def _match_ignoring_separators(
    normalized_names: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Match names to spellings that differ only in whitespace or punctuation, regardless of club."""
    name_keys = (
        normalized_names.select("written")
        .distinct()
        .withColumn("lookup", letters("written"))
    )
    spelling_keys = spellings.withColumn("lookup", letters("spelling"))
    matches = join_skewed(name_keys, spelling_keys, ["lookup"]).filter(
        col("written") != col("spelling")
    )
    return join_skewed(normalized_names, matches, ["written"])


def _generate_candidates(
    normalized_names: DataFrame,
    exact_matches: DataFrame,
    verdicts: DataFrame,
    directory: PersonDirectory,
) -> DataFrame:
    """Generate the candidate pairs to score individually: club members with a similar name, anyone
    whose spelling differs only in separators, and ``exact_matches`` that have a review verdict.
    """
    spellings = directory.every_spelling
    club_matches = _match_club_members(
        normalized_names, join_skewed(spellings, directory.clubs, ["person_id"])
    )
    reviewed_matches = semi_join(
        normalized_names.join(verdicts, list(NAME)),
        exact_matches,
        ["written", "person_id"],
    )
    candidate_sets = (
        club_matches,
        _match_ignoring_separators(normalized_names, spellings),
        reviewed_matches,
    )
    return materialize(
        union_by_name(*(pairs.select(*PAIR_KEY) for pairs in candidate_sets)).distinct()
    )


def _summarize_remaining_exact_matches(
    normalized_names: DataFrame, exact_matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Collapse each name's exact matches that are not in ``candidates`` into the top-ranked one.

    ``stands_for`` counts the collapsed matches. They all have the exact spelling, a different club
    and no verdict, so their odds are equal. Scoring one representative is equivalent to scoring
    them all and avoids join fan-out on common names.
    """
    match_counts = exact_matches.groupBy("written").agg(count("*").alias("bearers"))
    exact_candidates = candidates.join(normalized_names, list(NAME)).join(
        exact_matches, ["written", "person_id"]
    )
    candidate_ranks = exact_candidates.groupBy(*NAME).agg(
        collect_list("rnk").alias("taken")
    )
    used_ranks = coalesce("taken", array())
    first_unused_rank = array_min(
        array_except(sequence(lit(1), size(used_ranks) + 1), used_ranks)
    )
    remaining = (
        join_skewed(normalized_names, match_counts, ["written"])
        .join(candidate_ranks, list(NAME), "left")
        .withColumns(
            {"rnk": first_unused_rank, "stands_for": col("bearers") - size(used_ranks)}
        )
    )
    return join_skewed(remaining, exact_matches, ["written", "rnk"]).select(
        *PAIR_KEY, "stands_for"
    )


def _estimate_miss_rate(
    confirmed_pairs: DataFrame, candidates: DataFrame, directory: PersonDirectory
) -> float:
    """Return the smoothed fraction of confirmed pairs with a profile that ``candidates`` misses."""
    with_profiles = semi_join(confirmed_pairs, directory.people, ["person_id"])
    flagged_pairs = with_profiles.join(
        candidates.withColumn("proposed", lit(True)), PAIR_KEY, "left"
    )
    total_count, found_count = flagged_pairs.agg(count("*"), count("proposed")).first()
    return (total_count - found_count + 1) / (total_count + 2)


def _get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the majority ``verdict`` per reviewed pair: 1 (match), -1 (non-match) or 0 (tie)."""
    net_votes = F.sum(when(col("is_same") == 1, 1).otherwise(-1))
    cleaned_reviews = reviews.withColumn("player_name", without_marker("player_name"))
    return cleaned_reviews.groupBy(*PAIR_KEY).agg(signum(net_votes).alias("verdict"))


def resolve_roster(
    deliveries: DataFrame,
    profiles: DataFrame,
    reviews: DataFrame,
    renames: DataFrame | None,
) -> DataFrame:
    """Resolve each ``team_name`` and ``player_name`` to at most one ``person_id``.

    A name matches one of its ``candidates`` or none, so the odds of these outcomes are normalized
    to sum to one. The most likely outcome is returned, with its probability as ``confidence``.
    Ties go to the more complete profile, then the lower id. Confidence in a no-match result
    decreases the more often reviews confirm a person that candidate generation missed.

    Candidates are club members with a similar name, plus exact spelling matches regardless of club.
    Whether a person is a candidate depends only on that person and the name, not on other people.
    """
    directory = PersonDirectory(profiles, renames)
    verdicts = _get_majority_verdicts(reviews)
    names = materialize(get_scoresheet_names(deliveries))
    confirmed_pairs = semi_join(verdicts.filter(col("verdict") > 0), names, NAME)
    names_with_club = directory.with_club(names, "team_name")
    normalized_names = materialize(
        names_with_club.withColumn("written", plain("player_name"))
    )
    exact_matches = _find_exact_matches(normalized_names, directory)
    candidates = _generate_candidates(
        normalized_names, exact_matches, verdicts, directory
    )
    individual_pairs = (
        union_by_name(candidates, confirmed_pairs.select(*PAIR_KEY))
        .distinct()
        .withColumn("stands_for", lit(1))
    )
    pairs = union_by_name(
        individual_pairs,
        _summarize_remaining_exact_matches(normalized_names, exact_matches, candidates),
    )

    review_log_odds = VERDICT_LOG_ODDS * coalesce("verdict", lit(0))
    odds = exp(learn_log_odds(directory.compare(reviews)) + review_log_odds)
    sort_key = struct(-col("odds"), -col("filled"), "person_id")
    scores_by_name = (
        directory.compare(pairs)
        .join(verdicts, PAIR_KEY, "left")
        .withColumn("odds", odds)
        .groupBy(*NAME)
        .agg(
            min_by("person_id", sort_key).alias("favourite"),
            F.max("odds").alias("best_odds"),
            F.sum(col("odds") * col("stands_for")).alias("all_odds"),
            F.sum("stands_for").alias("candidates"),
        )
    )
    all_names = names.join(scores_by_name, list(NAME), "left")
    scored_names = materialize(all_names.fillna(0, ["all_odds", "candidates"]))
    no_match_prob = 1 / (1 + col("all_odds"))
    is_matched = col("best_odds") >= 1
    no_match_rate = scored_names.agg(avg(no_match_prob)).first()[0] or 0.0
    no_profile_prob = no_match_rate / (
        no_match_rate + _estimate_miss_rate(confirmed_pairs, candidates, directory)
    )
    confidence = no_match_prob * when(is_matched, col("best_odds")).otherwise(
        no_profile_prob
    )
    person_id = when(is_matched, col("favourite")).alias("person_id")
    return scored_names.select(
        *NAME, person_id, confidence.alias("confidence"), "candidates"
    )
