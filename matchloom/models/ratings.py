"""Club and account ratings, adjusted for teammate and opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.operators.documents import Layout
from matchloom.operators.match_stats import player_rows
from matchloom.operators.pairing import filter_decided_matches
from matchloom.operators.skew import fits_broadcast, lookup
from matchloom.session import materialize, stage

CLUBS_LAYOUT = Layout.of(result="team100Id team200Id")

# Checkpoints are cheaper than staged tables, but their size estimates compound until a staged table resets them.
_CHECKPOINT_INTERVAL = 5

INITIAL_RATING = 1500
# Monthly rating change per unit of mean residual (actual minus expected score), multiplied by the number of matches
# played, capped at `_COUNTED_MATCHES`.
_K_FACTOR = 32
_COUNTED_MATCHES = 10


def compute_club_strength(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute Bradley-Terry club strengths using the minorise-maximise update of Hunter (2004).

    Each club is also given one win and one loss against an opponent of strength 1, which keeps every strength positive
    and finite. Matches are pre-aggregated by club and opponent, so each iteration scales with the number of distinct
    matchups. The strengths are broadcast if they are small enough; otherwise a shuffle join is used.
    """
    unpivot_expr = "stack(2, team100Id, team200Id, winningTeam = 100, team200Id, team100Id, winningTeam = 200)"
    matchups = materialize(
        filter_decided_matches(pairs)
        .select("result.*")
        .filter("team100Id != team200Id")
        .selectExpr(f"{unpivot_expr} AS (club_id, opponent_id, won)")
        .groupBy("club_id", "opponent_id")
        .agg(*aliased(meetings="count(*)", victories="count_if(won)"))
    )
    update_expr = (
        "(sum(victories) + 1) / (2 / (max(own) + 1) + sum(meetings / (own + other)))"
    )
    rated = matchups.selectExpr("*", "1D AS own", "1D AS other")
    can_broadcast = fits_broadcast(rated.select("club_id", "own").distinct())
    for iteration in range(1, iterations):
        strengths = rated.groupBy("club_id").agg(*aliased(strength=update_expr))
        strengths = (
            materialize(strengths)
            if iteration % _CHECKPOINT_INTERVAL
            else stage(strengths)
        )
        clubs = strengths.toDF("club_id", "own")
        opponents = strengths.toDF("opponent_id", "other")
        if can_broadcast:
            rated = matchups.join(F.broadcast(clubs), "club_id").join(
                F.broadcast(opponents), "opponent_id"
            )
        else:
            rated = lookup(lookup(matchups, clubs, "club_id"), opponents, "opponent_id")
    return rated.groupBy("club_id").agg(
        *aliased(matches="sum(meetings)", wins="sum(victories)", strength=update_expr)
    )


def compute_player_ratings(pairs: DataFrame) -> DataFrame:
    """Compute monthly Elo ratings, with one row per account and month played, as of the end of that month.

    A team's rating is the mean of its five accounts, and all matches in a month use the ratings from its start.
    Months depend on earlier ones and run sequentially, but each is a distributed join that reads only its own matches.
    """
    games = stage(
        player_rows(filter_decided_matches(pairs)).select(
            "match_id", "puuid", "won", "month"
        ),
        "month",
    )
    months = sorted(row.month for row in games.select("month").distinct().collect())

    # The winners' residual (the `surprise` column) is the losers' expected win probability; the losers' is its negative.
    rating_diff = f"sum(IF(won, 1, -1) * coalesce(rating, {INITIAL_RATING})) OVER (PARTITION BY match_id) / 5"
    residual_expr = f"IF(won, 1, -1) / (1 + pow(10, {rating_diff} / 400))"
    adjustment = (
        f"{_K_FACTOR} * least(count(surprise), {_COUNTED_MATCHES}) * avg(surprise)"
    )
    new_rating = f"coalesce(max(rating), {INITIAL_RATING}) + coalesce({adjustment}, 0)"

    ratings = games.limit(0).selectExpr(
        "puuid", "month", "0L AS matches", "0D AS rating"
    )
    history = [ratings]
    for month in months:
        prev_ratings = ratings.select("puuid", "rating")
        rated = lookup(games.filter(F.col("month") == month), prev_ratings, "puuid")
        residuals = rated.selectExpr("puuid", f"{residual_expr} AS surprise")
        ratings = stage(
            residuals.unionByName(prev_ratings, allowMissingColumns=True)
            .groupBy("puuid")
            .agg(
                *aliased(
                    month=F.lit(month), matches="count(surprise)", rating=new_rating
                )
            )
        )
        history.append(ratings)
    return union_all(*history).filter("matches > 0")
