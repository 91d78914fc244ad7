"""Small synthetic feeds with a high density of edge cases.

IDs are null, blank, padded, too long or differ only in Unicode normalization form. Keys are skewed:
one user and one campaign account for a third of the rows. Timestamps collide, are deliberately
malformed, and fall on, just before and just after the boundaries of every time window the jobs use.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from bannerlake.tables import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    IMPRESSIONS,
    INSTALLS,
    TABLES,
    USERS,
    Table,
)

_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "NULL",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "😀",
]
_USERS = [
    *(f"U{i}" for i in range(40)),
    "U1 ",
    "u2",
    "Ю" * 50,
    "U3" + " " * 60,
    *_EDGE_CASE_IDS,
]
_BANNERS = [*(f"B{i}" for i in range(8)), "b1", *_EDGE_CASE_IDS]
_CAMPAIGNS = [
    *(f"C{i}" for i in range(8)),
    " C1",
    "start",
    "installed",
    *_EDGE_CASE_IDS,
]
_SEGMENTS = ["youth", "family", "Youth", "family ", "", None]

_BASE_TIMES = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 4, 8),
    datetime(2024, 4, 15),
    datetime(2024, 4, 30, 23, 30),
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0.25, 0.5, 1, 30, 60, 24 * 60, 7 * 24 * 60)
]
_TIME_JITTER = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
_EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "01.03.2024 10:00",
    "1970-01-01",
    "1969-12-31 23:59:59.5",
    "2024",
]

_FLAGS = [
    *"0000001111",
    "1.0",
    "1.9",
    ".5",
    " 1 ",
    "2",
    "-1",
    "true",
    "1,0",
    "3000000000",
    "-2147483648",
    "",
    None,
]
_BUDGETS = [
    "1000,50",
    "2,01",
    "0,005",
    "99.995",
    "1e3",
    "0",
    "-40,125",
    "1 500,50",
    "NaN",
    "1e13",
    "4e12",
    "",
    None,
]
_DOTTED_DATES = [
    "10.03.2024",
    "08.04.2024",
    "16.04.2024",
    "01.05.2024",
    "03.06.2024",
    "31.02.2024",
    "1.3.2024",
    None,
]
_CONTRACT_DAYS = [
    "2023-01-15 18:45:00",
    "2024-03-31T23:30:00-01:00",
    "2024-4-20",
    "2024-05-01",
    "2024-05-31",
    "soon",
]
_LABELS = [
    "регистрация",
    " Регистрация",
    "первый заказ",
    "ПЕРВЫЙ ЗАКАЗ ",
    "первый  заказ",
    "поиск",
    "\tпоиск",
    "",
    " ",
]
_MESSAGES = [
    'Тариф "Старт";\nвторая строка',
    "back\\slash\\",
    '"',
    "😀" * 3000,
    "",
    None,
]


class _FeedGenerator(Random):
    def hot(self, ids: list) -> str | None:
        return ids[0] if self.random() < 1 / 3 else self.choice(ids)

    def instant(self) -> datetime:
        return (
            self.choice(_BASE_TIMES)
            + self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_OFFSETS[:7])
            + self.choice(_TIME_JITTER)
        )

    def time(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(_EDGE_CASE_TIMES)
        ts = self.instant()
        east_of_utc = f"{ts + timedelta(hours=3)}+03:00"
        west_of_utc = f"{ts - timedelta(hours=9.5)}-09:30"
        return self.choice(
            [str(ts), str(ts), f" {ts.isoformat()}Z\t", east_of_utc, west_of_utc]
        )

    def row(self, table: Table) -> tuple:
        choice = self.choice
        if table is IMPRESSIONS:
            attributes = (
                choice(["сайт", "соцсеть", "", None]),
                choice(["phone", None]),
                choice(["iOS", "ios"]),
                choice(_EDGE_CASE_IDS),
            )
            return (
                self.hot(_BANNERS),
                self.hot(_CAMPAIGNS),
                self.hot(_USERS),
                self.time(),
                *attributes,
                choice(_FLAGS),
            )
        if table is INSTALLS:
            return (
                self.hot(_USERS[::2]),
                self.time(),
                choice(["баннер", "органика", "Баннер", "", None]),
            )
        if table is ACTIONS:
            labels = choice(";,").join(self.choices(_LABELS, k=self.randrange(6)))
            return self.hot(_USERS), self.time(), choice([labels, labels, labels, None])
        if table is BANNERS:
            return (
                choice(_BANNERS[:6] + _EDGE_CASE_IDS),
                choice(["видео", None]),
                choice(_MESSAGES),
                "300x250",
                choice(_SEGMENTS),
            )
        if table is CAMPAIGNS:
            ids = [*_CAMPAIGNS[:6], "C90", "C91", *_EDGE_CASE_IDS]
            return (
                choice(ids),
                choice(_BUDGETS),
                choice(_DOTTED_DATES[:2] + _DOTTED_DATES),
                choice(_DOTTED_DATES[2:5] + _DOTTED_DATES),
            )
        tariff = choice(["basic", "plus", "я" * 51, None])
        ids = _USERS[:36] + _EDGE_CASE_IDS
        return (
            choice(ids),
            choice(_SEGMENTS),
            tariff,
            choice(_CONTRACT_DAYS),
            choice([None, "2099-12-31", *_CONTRACT_DAYS]),
        )

    def rows(self, table: Table, count: int) -> list[tuple]:
        """Generate `count` rows, plus duplicates that are either exact or differ in one value."""
        rows = [self.row(table) for _ in range(count)]
        for original in self.choices(rows, k=count // 3):
            col_index = self.randrange(len(original) + 2)
            rows.append(
                original[:col_index]
                + self.row(table)[col_index : col_index + 1]
                + original[col_index + 1 :]
            )
        self.shuffle(rows)
        return rows

    def export(self, table: Table) -> str:
        """Generate CSV text with shuffled columns, varied and sometimes invalid headers, and ragged rows."""
        col_indices = [
            i
            for i, field in enumerate(table.fields)
            if self.random() < (0.98 if field.required else 0.7)
        ]
        self.shuffle(col_indices)
        names = [
            self.choice([field.name, field.export_name or field.name])
            for field in table.fields
        ]
        header = [
            self.choice(
                [names[i], names[i].upper(), f"({names[i].replace('_', '; ')})"]
            )
            for i in col_indices
        ]
        header += self.choice([[]] * 12 + [["comment"], [""], ["???"], header[:1]])
        records = [
            [row[i] for i in col_indices]
            for row in self.rows(table, self.choice([0, 6, 30]))
        ]
        records = [
            self.choice([record] * 6 + [record[:-1], [*record, "extra"], []])
            for record in records
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=";",
            quoting=quoting,
            lineterminator=self.choice(["\n", "\r\n"]),
        )
        writer.writerows([header, *records])
        return self.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + buffer.getvalue()


def generate_edge_case_feeds(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every feed, keyed by feed name."""
    generator = _FeedGenerator(seed)
    row_counts = {
        IMPRESSIONS: 1500,
        INSTALLS: 90,
        ACTIONS: 400,
        BANNERS: 24,
        CAMPAIGNS: 21,
        USERS: 60,
    }
    feeds = {
        table.feed: generator.rows(table, count) for table, count in row_counts.items()
    }
    redelivered_rows = [
        (*row[:1], "C5", *row[2:8], "2") for row in feeds["raw_impressions"][:40]
    ]
    files = [
        (table.file_name, generator.export(table))
        for table in (IMPRESSIONS, *TABLES)
        for _ in range(6)
    ]
    files += [
        files[0],
        ("notes.csv", "a;b\n1;2"),
        ("installs.csv", "user_id"),
        (INSTALLS.file_name, ""),
    ]
    return feeds | {
        "raw_impressions_late": generator.rows(IMPRESSIONS, 30)
        + feeds["raw_impressions"][30:60]
        + redelivered_rows,
        "raw_users_next": feeds["raw_users"][30:] + generator.rows(USERS, 12),
        "raw_campaigns_next": generator.rows(CAMPAIGNS, 21),
        "export_files": [
            (i, name, generator.instant(), text) for i, (name, text) in enumerate(files)
        ],
    }
