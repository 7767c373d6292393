"""Match probability model for scoresheet names and profiles, trained on manually reviewed pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    transform,
    try_divide,
)

from matchmart.learning.linear import Features, fit_log_odds, is_held_out, sigmoid
from matchmart.learning.spellings import (
    club_key,
    first_word,
    letters,
    spelling_variants,
    plain,
    surname,
)
from matchmart.operators.joins import semi_join
from matchmart.operators.ranking import first_per_key
from matchmart.operators.renames import CanonicalNames
from matchmart.people.profiles import drop_null_ids, explode_major_teams
from matchmart.schemas import PROFILE_SCHEMA
from matchmart.storage.scratch import materialize


class PersonDirectory:
    """Candidate people for name matching, with their spelling variants and clubs."""

    def __init__(self, profiles: DataFrame, renames: DataFrame | None = None):
        self._first_names = (
            None if renames is None else CanonicalNames(renames, club_key)
        )
        valid_profiles = drop_null_ids(profiles).withColumn("person_id", col("id"))
        non_null_count = sum(
            isnotnull(name).cast("int") for name in PROFILE_SCHEMA.names
        )
        names = valid_profiles.select(
            "person_id",
            non_null_count.alias("filled"),
            plain("name").alias("name"),
            plain("full_name").alias("full_name"),
        )
        # Deduplicate by person id, keeping the names from the most complete row.
        deduped_names = first_per_key(
            names, ["person_id"], [desc("filled"), "full_name", "name"]
        )
        spellings = spelling_variants("name", "full_name")
        self.people = materialize(
            deduped_names.select("person_id", "filled", spellings.alias("spellings"))
        )
        self.every_spelling = materialize(
            names.select("person_id", explode(spellings).alias("spelling")).distinct()
        )
        person_teams = explode_major_teams(
            valid_profiles.select("person_id", "major_teams")
        )
        self.clubs = materialize(
            self.with_club(person_teams, "listed_name")
            .select("person_id", "club")
            .dropna()
            .distinct()
        )

    def with_club(self, df: DataFrame, team_column: str) -> DataFrame:
        clubs = df.withColumn("club", col(team_column))
        if self._first_names:
            clubs = self._first_names.of_names(clubs, "club")
        return clubs.withColumn("club", club_key("club"))

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Score the similarity of ``team_name`` and ``player_name`` to the ``person_id`` profile.

        Pairs whose person has no profile are dropped.
        """
        normalized_name = col("written")
        memberships = self.clubs.withColumn("in_club", lit(True))

        def max_similarity(
            scorer: Callable[[Column, Column], Column], extract: Callable
        ) -> Column:
            scores = transform(
                "spellings",
                lambda variant: scorer(extract(normalized_name), extract(variant)),
            )
            return coalesce(array_max(scores).cast("double"), lit(0.0))

        return materialize(
            self.with_club(pairs, "team_name")
            .withColumn("written", plain("player_name"))
            .join(self.people, "person_id")
            .join(memberships, ["person_id", "club"], "left")
            .select(
                *pairs.columns,
                "filled",
                isnotnull("in_club").alias("in_club"),
                max_similarity(_levenshtein_similarity, letters).alias(
                    "name_similarity"
                ),
                max_similarity(_levenshtein_similarity, surname).alias(
                    "surname_similarity"
                ),
                max_similarity(_levenshtein_similarity, first_word).alias(
                    "given_similarity"
                ),
                max_similarity(_same_initial, first_word).alias("same_initial"),
            )
        )


def _levenshtein_similarity(one: Column, other: Column) -> Column:
    return 1 - try_divide(levenshtein(one, other), greatest(length(one), length(other)))


def _same_initial(one: Column, other: Column) -> Column:
    return one.substr(1, 1) == other.substr(1, 1)


def _build_features() -> Features:
    """Build match features. Unrelated names score about 0.5, so powers emphasize high similarity."""
    name_score = col("name_similarity")
    surname_score = col("surname_similarity") ** 4
    return {
        "same spelling": name_score == 1,
        "near spelling": name_score**4,
        "near surname": surname_score,
        "and same initial": surname_score * col("same_initial"),
        "and near given names": surname_score * col("given_similarity") ** 2,
        "lists the club": col("in_club"),
    }


def learn_log_odds(train_df: DataFrame) -> Column:
    """Fit the matcher and return a log-odds expression over ``PersonDirectory.compare`` output."""
    return fit_log_odds(train_df, _build_features(), col("is_same") == 1)


def score_reviews(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict ``match_probability`` for every reviewed pair, training on those not ``held_out``."""
    reviewed_profiles = semi_join(
        profiles, reviews.select(col("person_id").alias("id")), ["id"]
    )
    features_df = PersonDirectory(reviewed_profiles).compare(
        reviews.withColumn("held_out", is_held_out("review_id"))
    )
    log_odds = learn_log_odds(features_df.filter(~col("held_out")))
    probability = sigmoid(log_odds).alias("match_probability")
    return features_df.select(
        "review_id", "player_name", "person_id", "held_out", probability
    )
