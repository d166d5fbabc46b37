"""Schemas for the source tables and the two warehouses."""

from dataclasses import dataclass

ID_LENGTH = 50
SEASON_LENGTH = 20
PLACEHOLDER_NAME = "N/A"


@dataclass(frozen=True)
class Field:
    """A bigint, int, date or string column. `max_length` limits strings, in code points."""

    name: str
    type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns, in storage order. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec with only the given columns."""
        fields_by_name = {field.name: field for field in self.fields}
        return table(self.name, *(fields_by_name[column] for column in columns))


def table(name: str, *fields: Field) -> TableSpec:
    """Create a `TableSpec` from a name and fields."""
    return TableSpec(name, fields)


class StarSource:
    """Source tables for the surrogate-key star schema. Game and club ids are numeric."""

    GAMES = table(
        "games",
        Field("game_id", "bigint"),
        Field("competition_id"),
        Field("season"),
        Field("date", "date"),
        Field("home_club_id", "bigint"),
        Field("away_club_id", "bigint"),
        Field("home_club_goals", "int"),
        Field("away_club_goals", "int"),
    )
    CLUBS = table("clubs", Field("club_id", "bigint"), Field("name"))
    COMPETITIONS = table(
        "competitions", Field("competition_id"), Field("name"), Field("country_name")
    )
    TABLES = (GAMES, CLUBS, COMPETITIONS)

    GAME_RENAMES = {
        "game_id": "match_id",
        "date": "match_date",
        "home_club_goals": "home_goals",
        "away_club_goals": "away_goals",
    }
    COMPETITION_RENAMES = {"name": "competition_name", "country_name": "country"}


class Star:
    """The surrogate-key star schema: facts reference dates and seasons by generated ids."""

    FACT_MATCH = table(
        "fact_match",
        Field("match_id", "bigint"),
        Field("home_goals", "int"),
        Field("away_goals", "int"),
        Field("home_club_id", "bigint"),
        Field("away_club_id", "bigint"),
        Field("competition_id"),
        Field("date_id", "bigint"),
        Field("season_id", "bigint"),
    )
    DIM_SEASON = table("dim_season", Field("season_id", "bigint"), Field("season"))
    DIM_TIME = table(
        "dim_time",
        Field("date_id", "bigint"),
        Field("match_date", "date"),
        Field("year", "int"),
        Field("month", "int"),
        Field("day", "int"),
        Field("day_of_week"),
    )
    DIM_CLUB = table("dim_club", Field("club_id", "bigint"), Field("club_name"))
    DIM_COMPETITION = table(
        "dim_competition",
        Field("competition_id"),
        Field("competition_name"),
        Field("country"),
    )
    TABLES = (FACT_MATCH, DIM_SEASON, DIM_TIME, DIM_CLUB, DIM_COMPETITION)


class NaturalSource:
    """Source tables for the natural-key star schema. All ids are length-limited strings."""

    GAMES = table(
        "games",
        Field("game_id", max_length=ID_LENGTH),
        Field("date", "date"),
        Field("season", max_length=SEASON_LENGTH),
        Field("competition_id", max_length=ID_LENGTH),
        Field("home_club_id", max_length=ID_LENGTH),
        Field("away_club_id", max_length=ID_LENGTH),
        Field("home_club_goals", "int"),
        Field("away_club_goals", "int"),
    )
    PLAYERS = table(
        "players",
        Field("player_id", max_length=ID_LENGTH),
        Field("name"),
        Field("country_of_birth"),
        Field("country_of_citizenship"),
    )
    CLUBS = table(
        "clubs",
        Field("club_id", max_length=ID_LENGTH),
        Field("name"),
        Field("total_market_value"),
        Field("squad_size", "int"),
    )
    TABLES = (GAMES, PLAYERS, CLUBS)

    # These game columns become dimension primary keys, so a load requires them to be non-null.
    DIMENSION_KEYS = ("date", "season", "competition_id")


class Natural:
    """The natural-key star schema: dimensions use source keys, and facts have a result label."""

    FACT_MATCHES = table("fact_matches", *NaturalSource.GAMES.fields, Field("result"))
    DIM_TIME = table("dim_time", Field("date", "date"), Field("time_id", "date"))
    DIM_SEASON = table(
        "dim_season",
        Field("season", max_length=SEASON_LENGTH),
        Field("season_id", max_length=SEASON_LENGTH),
    )
    DIM_PLAYERS = table("dim_players", *NaturalSource.PLAYERS.fields)
    DIM_CLUBS = table("dim_clubs", *NaturalSource.CLUBS.fields)
    DIM_COMPETITIONS = table(
        "dim_competitions",
        Field("competition_id", max_length=ID_LENGTH),
        Field("competition_name"),
    )
    TABLES = (
        FACT_MATCHES,
        DIM_TIME,
        DIM_SEASON,
        DIM_PLAYERS,
        DIM_CLUBS,
        DIM_COMPETITIONS,
    )


GAME_COLUMNS = tuple(StarSource.GAMES.columns)
CLUB_ATTRIBUTES = ("name", "total_market_value", "squad_size")

# Manually entered games must fit both warehouse schemas: numeric ids and length-limited strings.
STAGED_GAMES = table(
    "staged_games",
    Field("game_id", "bigint"),
    Field("competition_id", max_length=ID_LENGTH),
    Field("season", max_length=SEASON_LENGTH),
    Field("date", "date"),
    Field("home_club_id", "bigint"),
    Field("away_club_id", "bigint"),
    Field("home_club_goals", "int"),
    Field("away_club_goals", "int"),
)

# Each update feed record holds a game's full new state, with the date as an unparsed string.
GAME_UPDATES_DDL = (
    "delivery_id bigint, game_id bigint, competition_id string, season string, date string, "
    "home_club_id bigint, away_club_id bigint, home_club_goals int, away_club_goals int, "
    "updated_at timestamp, received_at timestamp"
)
