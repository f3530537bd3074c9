"""Small versions of all input tables, populated with edge-case values.

All data is synthetic, including the deliberately malformed CSV text.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortscope.clinical import CLINICAL_COLUMNS, STANDARD_CODES
from cohortscope.plans.inputs_sql import MARKER_NAMES

BYTE_ORDER_MARK = "\ufeff"
EDGE_CASE_STRINGS = [
    *[None, "", " ", "NA", "null", "Male", "Yes", "asy", "ASY "],
    *["\u0410TA", "\uff2e", "\U0001f4c9", "#hash", "\ttab", "x" * 6000],
    *['a "quoted", remark', '"', '""', "back\\slash\\"],
    *[
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        f"{BYTE_ORDER_MARK}marked",
        "nul\0byte",
    ],
]
EDGE_CASE_INTS = [None, 0, 0, -1, -9, 2**31 - 1, -(2**31)]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]
EDGE_CASE_CSV_FIELDS = [
    *["", "NA", "N/A", '"NaN"', "None", '""', "Infinity"],
    *[" 5", "5 ", "5\r", "+5", "-0", "007", "1.", ".5", "1.50", "1e3", "\u0663"],
    *["2147483648", "-2147483648", "9" * 400],
    *['"12"', '"a,b"', '"say ""hi"""', '"' + 'long"",' * 3000 + '"'],
    *['stray"quote', '"unclosed', '"closed"late'],
]


class EdgeCaseRowFactory(random.Random):
    """Generate test rows. Each public method is named after the table it populates."""

    def exams(self) -> list[tuple]:
        return [self._exam(key) for key in self._keys(600)]

    def exam_feed(self) -> list[tuple]:
        messages = []
        for message_id in self._keys(200):
            sent_at = datetime(2025, 1, self.randint(1, 3), tzinfo=UTC)
            exam_id = self.choice([5, self.randint(650, 750)])
            messages.append((message_id, sent_at, *self._exam(exam_id)))
        return self.choices(messages, k=320)

    def exam_files(self) -> list[tuple]:
        columns = list(CLINICAL_COLUMNS)
        headers = [
            columns[::-1],
            [f" {name}\t" for name in columns],
            [f'" {name}"' for name in columns],
            [*columns, '"extra, column"'],
            [*columns, ""],
            [*columns, " age"],
            [*columns, "", ""],
            columns[1:],
            [name.upper() for name in columns],
            ['"age', *columns[1:]],
        ]
        bodies = [
            None,
            "",
            BYTE_ORDER_MARK,
            "\n1,2\n",
            ",".join(columns),
            ",".join(columns) + "\r\n",
        ]
        bodies += [self._body(header) for header in headers * 2 + [columns] * 8]
        return [
            (file_id, file_id % 3, "export.csv", body)
            for file_id, body in enumerate(bodies)
        ]

    def lab_panels(self) -> list[tuple]:
        rows = []
        for key in self._keys(300):
            latent_factor, markers = self.gauss(0, 1), {}
            for i, name in enumerate(MARKER_NAMES):
                value = round(i * latent_factor + self.gauss(0, 5), i % 3)
                markers[name] = self._mostly(value, EDGE_CASE_DOUBLES, 0.2)
            markers |= {"dilution": 0.1, "fibrinogen": None if rows else 3.0}
            label = self._mostly(int(latent_factor > 0), [None, 9])
            rows.append(
                (
                    key,
                    self._mostly("serum", EDGE_CASE_STRINGS),
                    1,
                    *markers.values(),
                    label,
                )
            )
        return rows

    def model_scores(self) -> list[tuple]:
        tags = [
            "fine",
            "Fine",
            "coarse",
            "",
            "only positives",
            "never positive",
            "unlabelled",
        ]
        rows = [self._score(tag) for tag in tags for _ in range(120)]
        return rows + rows[::9]

    def search_trials(self) -> list[tuple]:
        invalid_scores = [
            None,
            [],
            [0.9] * 4,
            [0.9] * 6,
            [0.9] * 4 + [None],
            [math.nan] * 5,
            [1.5] * 5,
        ]
        return [
            (
                key,
                self.choice([1, self.randint(2, 60)]),
                self.choice([1, 50, 100, 500]),
                self.choice([None, 1, 3, 10]),
                self.choice([0, 1, 4]),
                self.choice(["sqrt", "0.5", "log2"]),
                self.choice([2, 7, 10]),
                self.random() < 0.5,
                self._mostly(
                    self.choices([0.0, 0.1, 0.2, 0.7, 1.0], k=5), invalid_scores, 0.3
                ),
            )
            for key in self._keys(200)
        ]

    def codebook(self) -> list[tuple]:
        return [
            (feature, category, code)
            for feature, categories in STANDARD_CODES.items()
            for code, category in enumerate(categories)
        ]

    def _keys(self, count: int) -> list[int]:
        return [-(2**63), 2**63 - 1, *self.sample(range(-50, 700), count - 2)]

    def _mostly(self, value: object, edge_cases: list, rate: float = 0.05) -> object:
        return self.choice(edge_cases) if self.random() < rate else value

    def _instant(self) -> datetime | None:
        month_start = datetime(2024, self.choice([1, 2, 12]), 1, tzinfo=UTC)
        timestamp = month_start + timedelta(
            hours=self.randint(-30, 30), microseconds=-1
        )
        return self._mostly(
            timestamp, [None, datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]
        )

    def _clinical(self, odd_rate: float) -> list:
        has_disease = self.random() < 0.55
        values = {
            "age": self.randint(30, 70) + 5 * has_disease,
            "resting_bp": self.choice([0, 120, 130, self.randint(90, 180)]),
            "cholesterol": self.choice(
                [0, self.randint(150, 330), self.randint(150, 330)]
            ),
            "fasting_bs": self.randint(0, 1),
            "max_hr": self.randint(110, 190) - 35 * has_disease,
            "oldpeak": self.randint(0, 15 + 20 * has_disease) / 10,
            "heart_disease": int(has_disease),
        } | {
            name: self.choice(categories) for name, categories in STANDARD_CODES.items()
        }
        edge_cases = {
            str: EDGE_CASE_STRINGS,
            int: EDGE_CASE_INTS,
            float: EDGE_CASE_DOUBLES,
        }
        return [
            self._mostly(values[n], edge_cases[type(values[n])], odd_rate)
            for n in CLINICAL_COLUMNS
        ]

    def _exam(self, key: int) -> tuple:
        site = self._mostly(self.choice([1, 1, 2, self.randint(3, 80)]), [None])
        return (key, site, self._instant(), *self._clinical(odd_rate=0.05))

    def _body(self, header: list[str]) -> str:
        lines = [",".join(header)]
        for _ in range(30):
            values = dict(zip(CLINICAL_COLUMNS, self._clinical(odd_rate=0)))
            fields = [str(values.get(name.strip(' \t"'), "x")) for name in header]
            line = ",".join(
                self._mostly(field, EDGE_CASE_CSV_FIELDS, 0.03) for field in fields
            )
            bad_lines = ["", " ", lines[0], lines[-1], line[:9], line + ","]
            lines.append(self._mostly(line, bad_lines, 0.1))
        newline = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", BYTE_ORDER_MARK])
            + newline.join(lines)
            + self.choice(["", newline])
        )

    def _score(self, tag: str) -> tuple:
        label = {"only positives": 1, "unlabelled": None}.get(tag, self.randint(0, 1))
        decimals = {"coarse": 1, "": -1}.get(tag, 6)
        score = round(self.random() * 0.7 + 0.3 * (label or 0), decimals)
        return (
            self.choice([5, self.randint(-50, 800)]),
            tag,
            self.choice([None, 0, 1, 4, -7]),
            self._mostly(label, [None, 2]),
            self._mostly(int(score > 0.5 and tag != "never positive"), [None, -1]),
            self._mostly(score, EDGE_CASE_DOUBLES),
            self._instant(),
        )


def write_edge_case_table(name: str, schema: pa.Schema, output_dir: Path) -> None:
    """Generate the named table and write it to ``output_dir`` as Parquet."""
    columns = zip(*getattr(EdgeCaseRowFactory(7), name)())
    pq.write_table(
        pa.table(list(map(list, columns)), schema=schema),
        output_dir / f"{name}.parquet",
    )
