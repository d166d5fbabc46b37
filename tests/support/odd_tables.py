"""Small synthetic source tables covering a wide range of data quality issues.

The data is skewed: club 1 plays a third of the games, and many games share a date. IDs, strings
and numbers include the boundary values of their types.
"""

import csv
import datetime
import io
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DATE = pa.date32()
INSTANT = pa.timestamp("us", "UTC")
GAME_FIELDS = {
    "game_id": LONG,
    "competition_id": TEXT,
    "season": TEXT,
    "date": TEXT,
    "home_club_id": LONG,
    "away_club_id": LONG,
    "home_club_goals": INT,
    "away_club_goals": INT,
}
CLUB_FIELDS = {"name": TEXT, "total_market_value": TEXT, "squad_size": INT}
PLAYER_COLUMNS = (
    "player_id",
    "name",
    "country_of_birth",
    "country_of_citizenship",
    "field_position",
)
SCHEMAS = {
    "games": {**GAME_FIELDS, "round_name": TEXT, "attendance": INT, "note": TEXT},
    "clubs": {"club_id": LONG, **CLUB_FIELDS, "stadium_name": TEXT},
    "competitions": dict.fromkeys(
        ("competition_id", "name", "country_name", "competition_kind"), TEXT
    ),
    "players": dict.fromkeys(PLAYER_COLUMNS, TEXT),
    "game_updates": {
        "delivery_id": LONG,
        **GAME_FIELDS,
        "updated_at": INSTANT,
        "received_at": INSTANT,
    },
    "club_snapshots": {"club_id": LONG, "snapshot_date": DATE, **CLUB_FIELDS},
    "competition_snapshots": {
        "competition_id": TEXT,
        "snapshot_date": DATE,
        "name": TEXT,
        "country_name": TEXT,
    },
    "staged_games": {"row_id": LONG, **dict.fromkeys(GAME_FIELDS, TEXT)},
    "export_files": {"file_path": TEXT, "dataset": TEXT, "content": TEXT},
    "export_archives": {"file_path": TEXT, "content": pa.binary()},
    "upload_files": {"file_path": TEXT, "landed_at": INSTANT, "content": TEXT},
    "landed_exports": {"file_path": TEXT, "content": pa.binary()},
}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
TROPHY = "\N{TROPHY}"
CLUB_IDS = [*range(2, 14), 0, -5, 2**53 + 1, 2**63 - 1]
SEASONS = ["2021", "2022", "2023", "2024"]
EDGE_CASE_SEASONS = [None, "", "2021 ", "2020/21", "21", "0021", "2022\n", "../é=%"]
EDGE_CASE_SEASONS += [TROPHY * 20, "s" * 300]
COMPETITIONS = ["L1", "L2", "FRND"]
EDGE_CASE_COMPETITIONS = [None, "", "l1", "NA", TROPHY * 50, "c" * 51]
INVALID_DATES = [
    "",
    "2023-02-30",
    "07/08/2022",
    "postponed",
    " 2022-01-01",
    "2022-1-1",
    "0000-01-01",
]
EDGE_CASE_DATES = [
    None,
    "2024-02-29T23:59:59-11:00",
    "2022-01-011",
    "1582-10-10",
    "9999-12-31",
]
NAMES = [None, "", " \t", "North", f"{NBSP}North ", "north"]
NAMES += ["\N{ZERO WIDTH SPACE}North", 'A "B",\r\nC\\']
MARKET_VALUES = [None, "", "0", "-1", "3,5", "€3.5m"]
MARKET_VALUES += [" 7.25 ", "1e1", "10", ".5", "2.", "1D", "NaN", "120.5"]
RAW_NUMBER_STRINGS = [
    *(
        None,
        "",
        "NA",
        "#N/A N/A",
        " NA",
        "2.0",
        " 3",
        "+1",
        "-0",
        "1e1",
        "10e-1",
        "2.5",
        "1e-1",
    ),
    *(
        "two",
        "1D",
        "1 2",
        "3\n",
        "\t3",
        "٣",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e30",
    ),
    *(
        "9007199254740993",
        "9007199254740993.0",
        "9223372036854775807",
        "9223372036854775808",
    ),
]
PATHS = [
    "a b/%41+.csv",
    "_hidden",
    ".dot",
    "../up",
    "/abs:olute",
    "é*[x]{y}?~",
    "",
    "p" * 450,
]
START_TIME = datetime.datetime(2025, 4, 1, tzinfo=datetime.timezone.utc)


def write(output_dir, tables):
    """Write every source table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def build(seed):
    """Generate the source tables as lists of row dictionaries, keyed by table name."""
    generator = _TableGenerator(seed)
    snapshot_dates = [datetime.date(2019 + index, 7, 15) for index in range(6)]
    return {
        "games": generator.repeated([generator.game(i) for i in range(700)], "note"),
        "clubs": generator.repeated(
            [generator.club(club_id) for club_id in [1, *CLUB_IDS[2:], 77]],
            "stadium_name",
        ),
        "competitions": generator.repeated(
            [
                generator.competition(key)
                for key in COMPETITIONS + EDGE_CASE_COMPETITIONS[3:]
            ],
            "competition_kind",
        ),
        "players": generator.repeated(
            [generator.player(i) for i in range(150)], "field_position"
        ),
        "game_updates": generator.updates(300),
        "club_snapshots": generator.snapshots(
            generator.club, [1, *CLUB_IDS], snapshot_dates
        ),
        "competition_snapshots": generator.snapshots(
            generator.competition, list("ABCDEFGHIJ"), snapshot_dates
        ),
        "staged_games": [{"row_id": i, **generator.typed_game(i)} for i in range(400)],
        "export_files": generator.export_files(),
        "export_archives": generator.export_archives(),
        "upload_files": generator.upload_files(),
    }


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


class _TableGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.08):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def game(self, game_id):
        month_start = datetime.date(self.randint(2021, 2024), self.choice([2, 7]), 1)
        match_date = month_start + datetime.timedelta(
            self.choice([14, self.randrange(40)])
        )
        edge_case_goals = [None, None, -1, 2**31 - 1]
        return {
            "game_id": game_id,
            "competition_id": self.mostly(COMPETITIONS, EDGE_CASE_COMPETITIONS),
            "season": self.mostly(SEASONS, EDGE_CASE_SEASONS),
            "date": self.mostly(
                [str(match_date), f"{match_date} 18:30:00"],
                INVALID_DATES + EDGE_CASE_DATES,
            ),
            "home_club_id": self.mostly([1, *self.sample(CLUB_IDS, 2)], [None], 0.02),
            "away_club_id": self.mostly(CLUB_IDS, [None, 1, 1000 + game_id]),
            "home_club_goals": self.mostly(range(4), edge_case_goals, 0.04),
            "away_club_goals": self.mostly(range(3), edge_case_goals, 0.04),
            "round_name": self.choice([None, "Final"]),
            "attendance": self.choice([None, 0, -1, 250, 9000]),
            "note": self.choice(NAMES),
        }

    def club(self, club_id):
        return {
            "club_id": club_id,
            "name": self.mostly(["North"], NAMES, 0.5),
            "total_market_value": self.mostly(["10", "4.5"], MARKET_VALUES, 0.5),
            "squad_size": self.mostly([25], [None, 0, -3, 31], 0.3),
        }

    def competition(self, competition_id):
        return {
            "competition_id": competition_id,
            "name": self.mostly(["League"], NAMES, 0.3),
            "country_name": self.mostly(["Northland"], [None, "NORTHLAND"], 0.3),
        }

    def player(self, player_id):
        letters = self.choices(f"aAbé{TROPHY} ", k=self.randint(1, 4))
        return {
            "player_id": self.mostly(
                [str(player_id)],
                [f"00{player_id}", f"{player_id:x>51}", f"é{player_id}"],
            ),
            "name": self.mostly(
                ["".join(letters)], [*NAMES, "n" * 400, "n" * 399], 0.2
            ),
            "country_of_birth": self.choice([None, "Northland", "northland"]),
            "country_of_citizenship": self.mostly(
                ["Northland"], [None, "", "Southland"], 0.3
            ),
        }

    def repeated(self, rows, conflict_column):
        """Add exact duplicates, duplicates that conflict in one column, and rows with null keys."""
        key_column = next(iter(rows[0]))
        sample_size = max(len(rows) // 20, 1)
        rows = rows + self.sample(rows, sample_size) * 2
        rows += [
            {**row, conflict_column: "other"} for row in self.sample(rows, sample_size)
        ]
        rows += [{**row, key_column: None} for row in self.sample(rows, 3)] * 2
        self.shuffle(rows)
        return rows

    def snapshots(self, row_factory, keys, dates):
        rows = [
            {**row_factory(key), "snapshot_date": day} for key in keys for day in dates
        ]
        null_key_row = {
            **row_factory(None),
            "snapshot_date": dates[1] + datetime.timedelta(9),
        }
        return self.repeated(
            [row for row in rows if self.random() < 0.85] + [null_key_row], "name"
        )

    def updates(self, count):
        rows = []
        for _ in range(count):
            event_time = START_TIME + datetime.timedelta(
                self.choice([0, 45]), minutes=5 * self.randrange(8)
            )
            delay = datetime.timedelta(
                seconds=self.choice([-60, 1, 600, 600.000001, 10**6])
            )
            game = self.game(
                self.choice([self.randrange(700), self.randrange(690, 720)])
            )
            game["game_id"] = self.mostly([game["game_id"]], [None])
            updated_at = self.mostly([event_time], [None])
            rows.append(
                {**game, "updated_at": updated_at, "received_at": event_time + delay}
            )
        redeliveries = [
            {**row, "received_at": START_TIME + datetime.timedelta(200)}
            for row in rows[::7]
        ]
        return [
            {**row, "delivery_id": i - 9} for i, row in enumerate(rows + redeliveries)
        ]

    def typed_game(self, game_id):
        game = {
            name: None if v is None else str(v)
            for name, v in self.game(game_id).items()
        }
        for name in (
            name for name, data_type in GAME_FIELDS.items() if data_type != TEXT
        ):
            game[name] = self.mostly([game[name]], RAW_NUMBER_STRINGS, 0.15)
        return game

    def as_csv(self, rows, columns):
        columns, buffer = self.sample(list(columns), len(columns)), io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(columns)
        for row in rows:
            null_token = self.choice(["", "NA", "-1.#IND"])
            writer.writerow(
                null_token if row.get(name) is None else row[name] for name in columns
            )
            buffer.write(self.mostly([""], ["\n", "\r\n"]))
        return self.choice(["", BOM, "\n", f"{BOM}\r\n"]) + buffer.getvalue()

    def export_part(self, part, seasons, dates):
        """Generate one export part that is valid for both warehouses, as CSV text per table."""
        games = [self.game(100 * part + i) for i in range(self.randrange(30))]
        for game in games:
            game["competition_id"] = self.choice(["C0", "C1", "unknown"])
            game["season"], game["date"] = self.choice(seasons), self.choice(dates)
            game["home_club_id"] = self.mostly([game["home_club_id"]], ["2.0"], 0.2)
            game["home_club_goals"] = self.choice([None, "2.0", "1e1", 0])
        tables = {
            "games": games,
            "clubs": [self.club(club_id) for club_id in CLUB_IDS[part :: len(PATHS)]],
            "competitions": [self.competition(f"C{part}")],
            "players": [
                {**self.player(0), "player_id": f"0{part}{n}"} for n in range(part)
            ],
        }
        return {name: self.as_csv(rows, SCHEMAS[name]) for name, rows in tables.items()}

    def export_files(self):
        return [
            {"file_path": f"{path}{name}", "dataset": name, "content": content}
            for part, path in enumerate(PATHS)
            for name, content in self.export_part(
                part, ["9", "10", "1e1 "], EDGE_CASE_DATES[1:]
            ).items()
        ]

    def export_archives(self):
        archives = []
        for part, path in enumerate(PATHS):
            tables = self.export_part(
                part, ["9", "10", "2020/21", None], EDGE_CASE_DATES
            )
            members = self.sample(
                [(f"{name}.csv", text) for name, text in tables.items()], 3
            )
            extra_members = [
                ("old/games.csv", tables["games"]),
                ("games.CSV", "x"),
                ("é" * 200 + ".csv", ""),
            ]
            archives.append(
                {"file_path": path, "content": build_zip(members + extra_members)}
            )
        return archives

    def upload_files(self):
        def build_csv(columns, count):
            return self.as_csv([self.typed_game(n) for n in range(count)], columns)

        ragged_csv = (
            build_csv(SCHEMAS["games"], 5)
            + '1,2\n""\n \n'
            + "," * 11
            + '\n"a\nb",'
            + "3," * 20
        )
        contents = [
            *(build_csv(SCHEMAS["games"], count) for count in (0, 1, 3, 40)),
            build_csv([name.replace("season", "Season") for name in GAME_FIELDS], 4),
            *(
                "",
                BOM,
                "\r\n\n",
                "lonely",
                ragged_csv,
                ragged_csv,
                build_csv(GAME_FIELDS, 9).rstrip("\r\n"),
            ),
        ]
        paths = PATHS + [f"upload-{i}.csv" for i in range(len(contents) - len(PATHS))]
        return [
            {"file_path": path, "landed_at": START_TIME, "content": content}
            for path, content in zip(self.sample(paths, len(paths)), contents)
        ]
