"""Reports based on the club and player dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from starforge.matches import valid_games, market_value, unpivot_home_away, unique_games
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.periods import join_as_of
from starforge.operators.windows import with_rank
from starforge.plans.history import build_club_name_versions, extract_club_names
from starforge.scratch import materialize, materialize_with_count


def match_club_names_as_of(games: DataFrame, club_snapshots: DataFrame) -> DataFrame:
    """Return each game with club names from the latest snapshot on or before the match date."""
    versions = materialize(
        build_club_name_versions(extract_club_names(club_snapshots)).drop("version")
    )
    enriched = unique_games(games)
    for side in ("home", "away"):
        join_key = f"{side}_club_id"
        name_col = f"{side}_club_name"
        side_versions = versions.withColumnsRenamed(
            {"club_id": join_key, "club_name": name_col}
        )
        enriched = join_as_of(enriched, side_versions, join_key, "match_date")
    return enriched.select("game_id", "match_date", "home_club_name", "away_club_name")


def market_value_vs_results(
    games: DataFrame, clubs: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Return points per game by club market value quantile, numbered from lowest to highest."""
    market_values = (
        drop_duplicates_and_conflicts(clubs, "club_id", value=market_value())
        .select("club_id", "value")
        .dropna()
    )
    club_totals = (
        unpivot_home_away(valid_games(games))
        .groupBy("club_id")
        .agg(count("*").alias("played"), F.sum("points").alias("points"))
    )
    club_stats, n_clubs = materialize_with_count(
        club_totals.join(market_values, "club_id")
    )
    ranked = with_rank(
        club_stats, [], ["value", "club_id"], "rank", stored_rows=n_clubs
    )
    band = call_function("div", (col("rank") - 1) * n_bands, lit(n_clubs)) + 1
    return ranked.groupBy(band.cast("int").alias("band")).agg(
        count("*").alias("n_clubs"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("played").alias("played"),
        (F.sum("points") / F.sum("played")).alias("points_per_game"),
    )


def compute_player_country_flows(players: DataFrame) -> DataFrame:
    """Count players by country of birth and citizenship, with each pair's share of both totals."""
    flows = (
        drop_duplicates_and_conflicts(players, "player_id")
        .groupBy("country_of_birth", "country_of_citizenship")
        .agg(count("*").alias("n_players"))
    )
    n_players = col("n_players")
    n_born = F.sum(n_players).over(Window.partitionBy("country_of_birth"))
    n_citizens = F.sum(n_players).over(Window.partitionBy("country_of_citizenship"))
    return flows.withColumns(
        {
            "share_of_birth_country": n_players / n_born,
            "share_of_citizenship": n_players / n_citizens,
        }
    )
