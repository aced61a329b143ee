"""Generate a small synthetic dataset with far more skew and edge cases than real data.

A third of the rows share one email, and the same applies to the phone, agent, location, timestamp,
amount, staged ID, load and file. The invalid values are intentional.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_DEGREES = pa.decimal128(9, 6)
_TEXT = pa.string()
_ID = pa.int64()
_STORED_TYPES = {
    "transaction_id": _TEXT,
    "agent_name": _TEXT,
    "amount": pa.decimal128(12, 2),
    "status": _TEXT,
    "created_at": _TIME,
    "updated_at": _TIME,
    "lat": _DEGREES,
    "lon": _DEGREES,
    "email": _TEXT,
    "phone_number": _TEXT,
}
_STAGING_TYPES = _STORED_TYPES | {"created_at": _TEXT, "updated_at": _TEXT}

_CLUSTER_CENTERS = [
    (15.7, 77.2),
    (15.8, 77.3),
    (16.6, 78.8),
    (-15.7, -102.8),
    (0, 180),
    (89.99, 0),
    (-89.99, 40),
    (51.5, 0),
]
_EDGE_CASE_LOCATIONS = [
    (None, None),
    (12, None),
    (None, 77),
    (0, 0),
    (0, 180),
    (0, -180),
    (90, 10),
    (90, -70),
    (-90, 0),
    (95, 190),
    (200, 540),
    (15, 437),
    (-999.999999, 999.999999),
    (0.75, 2.25),
    (3.75, -2.25),
    (-0.3, -0.3),
    (12, 75),
    (21, 81),
]
_EDGE_CASE_AGENTS = [
    None,
    "",
    " ",
    "Desk 1 ",
    "DESK  1",
    "desk\t1",
    'The "Till", Ltd',
    "Two\nLines",
    "a\\",
    "Žofia",
    "𝒜",
]
_EDGE_CASE_STATUSES = [None, "", "Pending", "success", "FAILED", "Success ", " failed"]
_EDGE_CASE_AMOUNTS = [None, "0", "-12.50", "9999999999.99"]
_EDGE_CASE_EMAILS = [
    "ab@x.example",
    "aab@x.example",
    "ba@x.example",
    "áb@x.example",
    "𝒶b@x.example",
    "ab@x.exampl",
]
# Times near the one-year cutoff, a year end and two daylight saving time transitions.
_PEAK_HOURS = [
    datetime(2022, 8, 1, 9),
    datetime(2023, 1, 30, 23),
    datetime(2023, 3, 12, 1),
    datetime(2023, 6, 30, 23),
    datetime(2023, 7, 1, 23),
    datetime(2023, 7, 7, 12),
    datetime(2023, 11, 5, 0),
    datetime(2023, 12, 31, 23),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2000, 1, 1),
    datetime(2024, 12, 31),
]
_INVALID_PHONES = [
    None,
    "",
    "5876543210",
    "9123456789",
    " +919876543210",
    "98765",
    "९८७६५४३२१०",
]
_INVALID_EMAILS = [
    None,
    "",
    "a+b@x.example",
    "a@example",
    "\ta@x.example",
    "a@x.example\n",
]
_INVALID_TIMESTAMPS = [
    "2023-02-30",
    "",
    "2023-06-01T24:00:00",
    "2023-06-01T10:00:00Z",
    "0000-01-01",
]


def write_edge_case_data(folder: Path, seed: int = 0, size: int = 600) -> None:
    """Write all seven tables as Parquet, with `size` stored transactions."""
    generator = _EdgeCaseGenerator(random.Random(seed), size)
    tables = {
        "stored_transactions": (_STORED_TYPES, generator.stored()),
        "staging_transactions": (
            {"row_id": _ID, "load_id": _ID, "received_at": _TIME} | _STAGING_TYPES,
            generator.staging(),
        ),
        "csv_lines": (
            {"file_id": _ID, "line_no": _ID, "line": _TEXT},
            generator.csv_lines(),
        ),
        "error_transactions": ({"error_id": _ID} | _STAGING_TYPES, generator.errors()),
        "error_corrections": (
            {
                "correction_id": _ID,
                "error_id": _ID,
                "corrected_at": _TIME,
                "email": _TEXT,
                "phone_number": _TEXT,
            },
            generator.corrections(),
        ),
        "fraud_reviews": (
            {
                "review_id": _ID,
                "transaction_id": _TEXT,
                "reviewed_at": _TIME,
                "is_fraud": pa.bool_(),
            },
            generator.verdicts(),
        ),
        "watch_areas": (
            {
                "area_id": _ID,
                "area_name": _TEXT,
                "lat": _DEGREES,
                "lon": _DEGREES,
                "radius_meters": pa.int32(),
            },
            generator.areas(),
        ),
    }
    for name, (columns, rows) in tables.items():
        rows = list(rows) if size else []
        generator.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random, size: int):
        self.random = source
        self.size = size

    def stored(self):
        for index in range(self.size):
            yield self._payment() | {"transaction_id": _make_transaction_id(index)}

    def staging(self):
        for index in range(self.size):
            load_id = self._skewed(0, self.random.randrange(1, 30))
            received_at = _PEAK_HOURS[load_id % len(_PEAK_HOURS)] + timedelta(hours=49)
            yield {
                "row_id": 3 * index - 50,
                "load_id": load_id,
                "received_at": received_at,
            } | self._staged(load_id > 25)

    def errors(self):
        for index in range(self.size // 3):
            invalid_field = self.random.choice(
                [("phone_number", _INVALID_PHONES), ("email", _INVALID_EMAILS)]
            )
            yield {"error_id": index} | self._staged(True) | {
                invalid_field[0]: self.random.choice(invalid_field[1])
            }

    def corrections(self):
        for index in range(self.size // 2):
            staged_row = self._staged(False)
            correction = {
                name: self.random.choice([None, staged_row[name], staged_row[name]])
                for name in ("email", "phone_number")
            }
            error_id = self._skewed(7, self.random.randrange(self.size // 3 + 5))
            row = {
                "correction_id": index,
                "error_id": error_id,
                "corrected_at": self.random.choice(_EDGE_CASE_TIMESTAMPS),
            } | correction
            yield from [row] * self.random.choice([1, 1, 2])

    def verdicts(self):
        for index in range(self.size // 2):
            row = {
                "review_id": index,
                "transaction_id": _make_transaction_id(
                    self._skewed(1, self.random.randrange(self.size + 20))
                ),
                "reviewed_at": self.random.choice(_EDGE_CASE_TIMESTAMPS),
                "is_fraud": self.random.choice(
                    [None, True, False, False, False, False]
                ),
            }
            yield from [row] * self.random.choice([1, 1, 2])

    def areas(self):
        radii = [None, 0, 500, 5000, 300_000, 19_990_000]
        for index, (lat, lon) in enumerate(
            (_CLUSTER_CENTERS + _EDGE_CASE_LOCATIONS) * 2
        ):
            radius = self.random.choice(radii)
            yield {
                "area_id": index,
                "lat": _degrees(lat),
                "lon": _degrees(lon),
                "radius_meters": radius,
            }

    def csv_lines(self):
        valid_suffix = ",,,,,,,,a@x.example,9876543210"
        edge_case_records = [
            "",
            'T1,"cut off',
            "T2" + valid_suffix + ",extra",
            "T3" + valid_suffix[1:],
            valid_suffix,
            'T4,stray"quote' + valid_suffix[1:],
            'T5,,"1,000.50"' + valid_suffix[2:],
            "T6,,9999999999.995" + valid_suffix[2:],
            "T7,,,Elevenchars" + valid_suffix[3:],
            "T8,,,,2023-02-30" + valid_suffix[4:],
            "T9,,NaN,,,,,,,",
            'T10,"' + "\n" * 400 + '"' + valid_suffix[1:],
            "T11,, 1.005 ,Success      " + valid_suffix[3:],
            'T12,"",-25e-3' + valid_suffix[2:],
            '""' + valid_suffix,
        ]
        files = [[self._record() for _ in range(self.size // 3)], []]
        files += [
            [self._record() for _ in range(self.size // 40)] + [last_record]
            for last_record in edge_case_records
        ]
        files += [
            files[-1],
            files[-1][::-1],
            [line + "\r" for line in files[-1]],
            [],
            files[2],
        ]
        files += [
            [*files[3], *files[0][:40], *files[3]],
            ["T13,bare\nline feed" + valid_suffix[1:]],
        ]
        headers = [
            ",".join(_STORED_TYPES),
            "\ufeffId,Agent\r",
            '"two\nlines"',
            "",
            'open "quote',
        ]
        for file_index, records in enumerate(files):
            file_id = (file_index - 3) * 10 ** (file_index % 4) * 7 + file_index
            if file_index != 14:
                yield {
                    "file_id": file_id,
                    "line_no": 1,
                    "line": headers[file_index % len(headers)],
                }
            for line_index, line in enumerate(records):
                yield {
                    "file_id": file_id,
                    "line_no": 2 + line_index * (1 + file_index % 2),
                    "line": line,
                }

    def _skewed(self, hot_value, default_value, edge_cases=()):
        draw = self.random.random()
        if draw < 1 / 3:
            return hot_value
        return (
            self.random.choice(edge_cases)
            if edge_cases and draw > 0.88
            else default_value
        )

    def _payment(self) -> dict:
        rng = self.random
        user_id = rng.randrange(self.size // 12)
        center = (
            _CLUSTER_CENTERS[user_id % len(_CLUSTER_CENTERS)]
            if rng.random() < 0.9
            else rng.choice(_CLUSTER_CENTERS)
        )
        jittered_point = [
            degrees + rng.gauss(0, rng.choice([0.0004, 0.02, 0.07]))
            for degrees in center
        ]
        lat, lon = (
            self._skewed(_CLUSTER_CENTERS[0], jittered_point, _EDGE_CASE_LOCATIONS)
            if user_id % 3
            else jittered_point
        )
        timestamp = rng.choice(_PEAK_HOURS) + timedelta(
            minutes=5 * rng.randrange(30), microseconds=rng.randrange(2)
        )
        created_at = self._skewed(
            datetime(2023, 1, 31), timestamp, _EDGE_CASE_TIMESTAMPS
        )
        amount = self._skewed(
            "100", f"{rng.lognormvariate(5, 1.5):.2f}", _EDGE_CASE_AMOUNTS
        )
        return {
            "agent_name": self._skewed(
                "Quorvane Online Desk",
                f"Desk {user_id // 8 + rng.randrange(3)}",
                _EDGE_CASE_AGENTS,
            ),
            "amount": amount and Decimal(amount),
            "status": self._skewed("Failed", "Success", _EDGE_CASE_STATUSES),
            "created_at": created_at,
            "updated_at": rng.choice([None, created_at, *_PEAK_HOURS[:3]]),
            "lat": _degrees(lat),
            "lon": _degrees(lon),
            "email": self._skewed(
                "walkin@counter.example", f"user{user_id}@x.example", _EDGE_CASE_EMAILS
            ),
            "phone_number": (
                self._skewed("6000000000", f"7{user_id // 2:09d}")
                if user_id % 4
                else f"8{user_id:09d}"
            ),
        }

    def _staged(self, inject_errors: bool) -> dict:
        rng, row = self.random, self._payment()
        email, phone = row["email"], row["phone_number"]
        id_index = rng.randrange(self.size * 3 // 4, self.size * 3 // 2)
        transaction_id = _make_transaction_id(self._skewed(3 * self.size, id_index))
        row |= {
            "transaction_id": (
                None if inject_errors and rng.random() < 0.1 else transaction_id
            ),
            "email": self._skewed(email, f" {email.upper()} ", _INVALID_EMAILS),
            "phone_number": self._skewed(
                phone, rng.choice(["+91 ", "91", "0"]) + phone + " x2", _INVALID_PHONES
            ),
        }
        for name in ("created_at", "updated_at"):
            timestamp = row[name]
            timestamp_strings = timestamp and [
                timestamp.isoformat(),
                str(timestamp),
                f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}+05:30",
            ]
            row[name] = rng.choice(
                _INVALID_TIMESTAMPS
                if inject_errors and rng.random() < 0.1
                else timestamp_strings or [None]
            )
        return row

    def _record(self) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            should_quote = (
                value == ""
                or set(text) & set('",\n')
                or (text and self.random.random() < 0.1)
            )
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        row = self._staged(False)
        return ",".join(format_field(row[name]) for name in _STORED_TYPES)


def _make_transaction_id(index: int) -> str:
    """Build a transaction ID. IDs in each group of three differ only by case or a trailing space."""
    return ("TX{}", "tx{}", "TX{} ")[index % 3].format(index // 3)


def _degrees(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.6f}")
