"""Generate small test tables that cover the edge cases the schemas allow.

All posts, profiles and malformed lines are synthetic. Low-cardinality IDs, names and timestamps force duplicates,
ties and boundary cases, and nullable fields are randomly set to null.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens import schemas

SCHEMAS = {
    "statuses": schemas.STATUSES,
    "tweets": schemas.TWEETS,
    "users": schemas.USERS,
    "places": schemas.PLACES,
    "tweet_labels": schemas.TWEET_LABELS,
    "lexicon": schemas.LEXICON,
    **dict.fromkeys(
        ["feed_lines", "tweet_lines", "user_lines", "place_lines"], schemas.PACKED_LINES
    ),
}
LEXICON = {
    "assédio": "harassment",
    "assedio": "harassment",
    "a.b": "dots",
    "rede de amparo": "help",
    "nunca": "unused",
}

_USER_IDS = [-(2**63), -7, 0, *range(1, 34), 2**53 + 1, 2**53 + 2, 2**63 - 1]
_SCREEN_NAMES = [
    "Ana",
    "ana",
    "ANA",
    "Bé",
    "",
    "null",
    "a:b",
    "ねこ",
    "ｚ",
    "😀",
    *(f"User{i}" for i in range(30)),
]
_TEXT_FRAGMENTS = [
    *[
        "assédio",
        "ASSÉDIO",
        "assedio",
        "assédio!",
        "asse\u0301dio",
        "#assédio",
        "a.b",
        "axb",
        "rede de amparo",
    ],
    *[
        "rede  de amparo",
        "#A",
        "#a",
        "#a,",
        "#",
        "x#y",
        "#ｚ",
        "#😀",
        "@",
        "@:",
        "@ana,",
        "x@ana",
        ":@ana",
        "@a:na",
    ],
    *[
        "palavra comprida",
        "violência",
        "número_42",
        "ねこねこねこねこ",
        "😀",
        '"aspas"',
        "\\",
        "https://x.example/a",
        "",
    ],
]
_CAMPAIGN_TEXT = "todos juntos na praça amanhã cedo"
_MALFORMED_NUMBERS = [
    "",
    " 7 ",
    "+3",
    "-0",
    "1.5",
    "null",
    "2147483648",
    "99999999999999999999",
    "٣",
    "\t5",
    "yes",
    "TRUE",
]
_START_TIME = datetime(2024, 3, 8, 23, 0, tzinfo=UTC)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def blank_some(self, row: dict, *required_fields: str) -> dict:
        return {
            key: (
                None
                if key not in required_fields and self.random.random() < 0.06
                else value
            )
            for key, value in row.items()
        }

    def account(self) -> int:
        return 1 if self.random.random() < 0.33 else self.pick(*_USER_IDS)

    def text(self) -> str:
        if self.random.random() < 0.04:
            return self.pick(
                "",
                f"@Ana {_CAMPAIGN_TEXT.upper()}",
                f"{_CAMPAIGN_TEXT}\nhttp://x.example",
                f" {_CAMPAIGN_TEXT}",
            )
        fragments = self.random.choices(_TEXT_FRAGMENTS, k=self.random.randint(1, 7))
        names = self.random.choices(
            _SCREEN_NAMES,
            [1 / (1 + rank) for rank in range(len(_SCREEN_NAMES))],
            k=self.pick(0, 1, 2, 3),
        )
        fragments += [f"@{name}{self.pick('', '', ':')}" for name in names]
        self.random.shuffle(fragments)
        return "".join(
            fragment + self.pick(*[" "] * 12, "  ", "\t", "\n", "\r\n", "\xa0", ", ")
            for fragment in fragments
        )[:-1]

    def date_text(self, days: tuple[int, ...] = (0, 1, 2, 4, 9, 16)) -> str:
        seconds = self.pick(0, 1, 60, 61, 120, 1800, 3599, 3600, 3601, 7200, 9000)
        timestamp = _START_TIME + timedelta(days=self.pick(*days), seconds=seconds)
        zone = self.pick(*["+0000"] * 12, "-0300", "+0530", "BRT")
        malformed_dates = [
            "",
            "2024-03-08 10:00:00",
            "Fri Feb 30 10:00:00 +0000 2024",
            "Fri Mar 08 xx:00:00 +0000 2024",
        ]
        return (
            self.pick(*malformed_dates)
            if self.random.random() < 0.05
            else timestamp.strftime(f"%a %b %d %H:%M:%S {zone} %Y")
        )

    def tweet(self) -> dict:
        tweet_id = self.pick(500, *[self.random.randint(1, 500)] * 19)
        row = {
            "id": tweet_id,
            "text": self.text(),
            "created_at": self.date_text(),
            "in_reply_to_status_id_str": self.pick(
                "",
                "-1",
                "0",
                "+3",
                "007",
                str(tweet_id),
                "9" * 25,
                *[str(tweet_id - self.pick(1, 1, 2))] * 6,
            ),
            "in_reply_to_user_id_str": self.pick("", "-1", "3"),
            "in_reply_to_screen_name": self.pick(*_SCREEN_NAMES),
            "user_id": self.pick(99, *[self.account()] * 15),
            "place_id": self.pick("", "p0", "p1", "p2", "p3", "missing"),
            "quoted_status_id": self.pick(0, -1, 2**63 - 1),
            "is_quote_status": self.pick(True, False),
            "retweeted_status_id": self.pick(
                None, 0, -1, self.pick(1, 2, 3, 4, 5, 6, 900)
            ),
            "retweet_count": self.pick(0, 1, 2**31 - 1),
            "favorite_count": self.pick(0, 1, -1),
            "lang": self.pick("pt", "pt", "pt", "", "null", " en "),
        }
        if (row["retweeted_status_id"] or 0) > 0 and self.random.random() < 0.7:
            row["created_at"] = (
                f"Fri Mar 01 10:0{self.pick('0:00', '1:00', '1:01')} +0000 2024"
            )
        return self.blank_some(row, "id")

    def user(self) -> dict:
        user_id = self.account()
        statuses_count = self.pick(0, 1, 2, -5, 65_535, 65_536, 131_072, 2**31 - 1)
        row = {
            "id": user_id,
            "name": self.pick("Ana", " Ana", 'A "B", C', ""),
            "screen_name": self.pick(
                self.pick(*_SCREEN_NAMES),
                *[_SCREEN_NAMES[_USER_IDS.index(user_id)]] * 6,
            ),
            "location": self.pick("", "lá"),
            "url": "https://x.example",
            "description": self.pick(
                "", "oi", "oi", "um, dois", "linha\nlinha\r", "fim\\"
            ),
            "verified": self.pick(True, False),
            **{
                name: self.pick(0, -3, 10, 999, 2**31 - 1)
                for name in schemas.USERS.names[7:11]
            },
            "statuses_count": statuses_count,
            "created_at": self.date_text(
                days=(-400, -365, -30, -7, 1, 2, 2, 2, 2, 4, 4, 4, 9, 9, 9, 9)
            ),
            "utc_offset": self.pick(-1, 0, -10_800, 19_800, 50_400),
            "time_zone": self.pick("", "Leste"),
            "geo_enabled": self.pick(True, False),
            "lang": "pt",
            "profile_image_url_https": self.pick("", *["https://x.example/p.jpg"] * 9),
        }
        return self.blank_some(row, "id")

    def place(self) -> dict:
        spellings = ["", "São", "Sao", "são", 'O "Porto"', "Vila, Sul"]
        row = {name: self.pick(*spellings) for name in schemas.PLACES.names}
        row["id"] = self.pick("p0", "p0", "p1", "p2", "p3")
        return self.blank_some(
            row if row["id"] != "p3" else {**dict.fromkeys(row, ""), "id": "p3"}, "id"
        )

    def status(self) -> dict:
        created_at = _START_TIME + timedelta(
            seconds=self.random.randrange(12) * 1800
            + self.pick(0, 0, 0, 0.5, 1, 299, 300)
        )
        row = {
            "id": self.random.randint(1, 300),
            "text": self.text(),
            "created_at": created_at,
            "arrival_ts": created_at
            + timedelta(
                seconds=self.pick(0, 0, 0.999, 1, 30, -1.5, 600, 600.000001, 9000)
            ),
            "in_reply_to_status_id": self.pick(-1, 7, self.random.randint(1, 300)),
            "in_reply_to_user_id": self.pick(-1, 3),
            "in_reply_to_screen_name": self.pick(*_SCREEN_NAMES),
            "author": self.blank_some(
                {
                    **self.user(),
                    "created_at": self.pick(
                        _START_TIME, _START_TIME.replace(year=1969)
                    ),
                }
            ),
            "place": self.pick(
                None, self.blank_some(self.place()), dict.fromkeys(schemas.PLACES.names)
            ),
            "quoted_status_id": self.pick(-1, 5),
            "quoted_status": self.pick(None, {"id": 5}, {"id": None}),
            "retweeted_status": self.pick(None, None, None, {"id": 6}, {"id": None}),
            "retweet_count": 0,
            "favorite_count": 1,
            "lang": "pt",
        }
        return self.blank_some(row, "id", "created_at", "arrival_ts")

    def damaged(self, line: str) -> list[str]:
        corrupted = self.pick(
            "", line[: len(line) // 2], line + ",extra", line + ",", '"' + line
        )
        return (
            (corrupted if self.random.random() < 0.15 else line)
            .replace("\r", "\n")
            .split("\n")
        )

    def comma_lines(self, row: dict) -> list[str]:
        fields = ["" if value is None else str(value) for value in row.values()]
        if self.random.random() < 0.25:
            fields[self.random.randrange(len(fields))] = self.pick(*_MALFORMED_NUMBERS)
        escape_mode = self.pick("blanking", "blanking", "quoting", "bare")
        if escape_mode == "blanking":
            fields = [
                field.translate(str.maketrans(",\r\n", "   ")) for field in fields
            ]
        elif escape_mode == "quoting":
            fields = [
                (
                    '"' + field.replace('"', '""') + '"'
                    if {",", '"'} & set(field)
                    else field
                )
                for field in fields
            ]
        return self.damaged(",".join(fields))

    def json_lines(self) -> list[str]:
        row = {**self.status(), "created_at": self.date_text(), "unknown": [{"id": 1}]}
        del row["arrival_ts"]
        row["author"] = row["author"] and {
            **row["author"],
            "created_at": self.date_text(),
        }
        row["id"] = self.pick(*[row["id"]] * 12, None, "12", 1.0, 2**63, -(2**63))
        del row[self.pick(*row)]
        return self.damaged(json.dumps(row, ensure_ascii=self.pick(True, False)))

    def packed(self, records: list[list[str]]) -> list[dict]:
        return [
            {"source_file": self.pick(*"abcdef"), "line": line}
            for lines in records
            for line in lines
        ]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    tables = {
        "lexicon": [{"term": term, "topic": topic} for term, topic in LEXICON.items()],
        **tables,
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "statuses": [generator.status() for _ in range(700)],
        "tweets": [generator.tweet() for _ in range(900)],
        "users": [generator.user() for _ in range(250)],
        "places": [generator.place() for _ in range(40)],
        "tweet_lines": generator.packed(
            [generator.comma_lines(generator.tweet()) for _ in range(600)]
        ),
        "user_lines": generator.packed(
            [generator.comma_lines(generator.user()) for _ in range(250)]
        ),
        "place_lines": generator.packed(
            [generator.comma_lines(generator.place()) for _ in range(150)]
        ),
        "feed_lines": generator.packed([generator.json_lines() for _ in range(150)]),
    }
    tables_with_duplicates = {name: rows + rows[::9] for name, rows in tables.items()}
    labels = [
        {"tweet_id": tweet_id, "hostile": generator.pick(0, 0, 1)}
        for tweet_id in range(0, 600, 3)
    ]
    return write_tables(output_dir, {**tables_with_duplicates, "tweet_labels": labels})
