"""Generate a small random tracker dataset that is far dirtier than real data. All names and texts are synthetic.

The data is skewed: one ticket and one member each account for a third of the rows. Timestamps come from a coarse
grid around year ends, a quarter end and a daylight-saving transition, so ties and exact boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    change,
    comment,
    make_member,
    ticket,
    make_worklog,
    write_tables,
)

ANCHOR_DATES = [
    datetime(2023, 12, 30),
    datetime(2024, 3, 9),
    datetime(2024, 9, 24),
    datetime(2024, 12, 24),
]
LOGINS = ["ada", "bo_2", "cy", "dee", "robot"]
STATUSES = [
    "open",
    "in_progress",
    " In_Progress",
    "blocked",
    "in_review",
    "done",
    "DONE ",
    "cancelled",
]
FIELD_VALUES = {
    "status": [*STATUSES, "done\t", "blocked>done", "ÉCHEC", "", " ", None],
    "assignee": [*LOGINS, "ada", "ada", " ADA ", "stranger", "", None],
    "priority": ["low", " High", "", None],
    "due_date": [
        "2024-02-29",
        " 2024-05-01 ",
        "2023-02-29",
        "2024-5-1",
        "2024-05-01\n",
        "0000-01-01",
        "",
        None,
    ],
    "title": ["done", None],
}
WORDS = [
    *[
        "export",
        "Timeout!",
        "re-export",
        "exports",
        "LOGIN",
        "error_login",
        "error2",
        "GRÖẞE",
        "Größe",
    ],
    *["invoice/export", "𝒳export", "画面", "🙂", "\r\n", "\u2028", "\x00", '"\\'],
    *[
        "@ada",
        "@ADA,",
        "(@bo_2)",
        "@@cy",
        "@ada@dee",
        "mail@dee.example",
        "é@dee",
        "@nobody",
        "@",
    ],
]
MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        "null",
        "7",
        "{}",
        "<html>",
        '{"ref": "a"',
        "{'ref': 'a', 'version': 1, 'action': 'delete'}",
    ],
    '[{"ref": "a", "version": 1, "action": "delete"}]',
    '{"ref": "a", "version": 1, "action": "delete"} tail',
    '{"ref": "a", "version": 1, "action": "delete"}]',
    '{"ref": "a", "version": 1, "action": "delete"}, {}',
    '{"ref": "a", "version": 1, "action": "delete",}',
    '{"ref": "a", "version": 01, "action": "delete"}',
    '{"ref": "a", "version": 1e0, "action": "delete"}',
    '{"ref": "a", "version": 1, "action": "delete", "extra": NaN}',
    '{"REF": "a", "version": 1, "action": "delete"}',
    ' \n{"ref": 1, "ref": "twice", "version": 1, "action": "upsert", "board": "AA", "x": {"y": 1, "y": 2}} ',
    '{"ref": "m", "version": 1, "action": "upsert", "board": "AA", "requester": {"email": 1, "email": "e"}}',
    '{"ref": "a", "version": 1, "action": "delete", "ref": null}',
]


def write_messy_tracker(output_dir, seed):
    """Write all raw tables to `output_dir` and return its path."""
    return write_tables(output_dir, **MessyTrackerGenerator(seed).tables())


class MessyTrackerGenerator:
    N_TICKETS = 60

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        return {
            "boards": self.boards(),
            "members": [
                make_member(index + 1, login, login == "robot")
                for index, login in enumerate(LOGINS)
            ],
            "member_rates": [self.rate(index) for index in range(25)],
            "tickets": [self.ticket(index) for index in range(self.N_TICKETS)],
            "ticket_changes": self.with_repeats(
                [self.change(index) for index in range(-5, 900)]
            ),
            "ticket_comments": self.with_repeats(
                [self.comment(index) for index in range(400)]
            ),
            "ticket_links": self.with_repeats([self.link() for _ in range(130)]),
            "worklogs": self.with_repeats(
                [row for index in range(150) for row in self.revisions(index)]
            ),
            "timesheet_lines": [self.timesheet_line(index) for index in range(400)],
            "intake_messages": self.with_repeats(self.messages()),
            **self.sales(),
        }

    def with_repeats(self, rows):
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [self.pick(rows)] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def mostly_good(self, valid_values, invalid_values):
        return self.pick(
            valid_values if self.random.random() < 0.85 else invalid_values
        )

    def moment(self):
        days = self.pick([0, 0, 1, 1, 2, 3, 7, 8, 15])
        hours = self.pick([0, 0, 0.5, 1, 2, 2.5, 9, 12, 17, 23.5])
        return self.pick(ANCHOR_DATES) + timedelta(
            days, hours=hours, microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def any_ticket(self):
        return self.random.randrange(-2, self.N_TICKETS)

    def skewed_ticket(self):
        return self.pick([1, self.any_ticket(), self.any_ticket()])

    def skewed_member(self):
        return self.pick([1, 1, 1, 2, 3, 4, 5, 99, None])

    def text(self):
        return self.pick(
            [
                None,
                "",
                *(" ".join(self.random.choices(WORDS, k=size)) for size in (1, 3, 6)),
            ]
        )

    def boards(self):
        holidays = [
            date(2024, 12, 25),
            None,
            date(2024, 3, 11),
            date(2024, 3, 10),
            date(2024, 12, 25),
        ]
        settings = [
            ("AA", "Ops", 330, 480, holidays),
            ("BB", "Ops", -480, 0, []),
            ("17", None, None, None, None),
        ]
        columns = (
            "board_code",
            "department",
            "utc_offset_minutes",
            "response_target_minutes",
            "holidays",
        )
        return [
            {"board_id": index + 1, **dict(zip(columns, row))}
            for index, row in enumerate(settings)
        ]

    def rate(self, rate_id):
        return {
            "rate_id": rate_id,
            "member_id": self.pick([1, 1, 2, 3]),
            "valid_from": self.moment().date(),
            "hourly_cents": self.pick([None, 0, 30, -90, 4515]),
        }

    def ticket(self, ticket_id):
        return ticket(
            ticket_id,
            board_id=self.pick([1, 1, 2, 3, 9]),
            parent_id=(
                self.pick([None, 1, ticket_id - 1, ticket_id - 1, self.any_ticket()])
                if ticket_id > 1
                else None
            ),
            reporter_id=self.skewed_member(),
            created_at=self.moment(),
            kind=self.pick(["bug", "bug", "Bug", "chore", "", None]),
            priority=self.pick(FIELD_VALUES["priority"]),
            title=self.text(),
            description=self.text(),
            estimate_minutes=self.pick([None, -5, 0, 30, 90, 2**31 - 1]),
            due_date=self.pick([None, self.moment().date()]),
            tags=self.pick([None, [], ["a", None, "a"]]),
            origin=self.pick(
                [None, {}, {"channel": ""}, {"channel": "web", "locale": "de"}]
            ),
        )

    def change(self, change_id):
        field = self.pick(["status", "status", "assignee", *FIELD_VALUES])
        ticket_id = self.skewed_ticket()
        changed_at = self.moment()
        if ticket_id % 3 == 1 and changed_at > ANCHOR_DATES[-1]:
            changed_at -= timedelta(days=200)
        delay = timedelta(hours=self.pick([0, 0, 0, -5, 1, 1.5, 24, 25, 3000]))
        fields = {"actor_id": self.skewed_member(), "received_at": changed_at + delay}
        return change(
            change_id,
            ticket_id,
            changed_at,
            self.pick(FIELD_VALUES[field]),
            field,
            **fields,
        )

    def comment(self, comment_id):
        return comment(
            comment_id,
            self.skewed_ticket(),
            self.moment(),
            self.skewed_member(),
            self.text(),
        )

    def link(self):
        source = self.skewed_ticket()
        return {
            "from_ticket_id": source,
            "to_ticket_id": self.pick(
                [source, source + 1, source + 1, source + 2, self.any_ticket()]
            ),
            "link_type": self.pick(
                [
                    "blocks",
                    "blocks",
                    "blocks",
                    "duplicates",
                    "duplicates",
                    "Blocks",
                    None,
                ]
            ),
        }

    def revisions(self, entry_id):
        for revision in self.random.sample(range(5), self.pick([1, 1, 2, 4])):
            fields = {"revision": revision, "recorded_at": self.moment()}
            if self.random.random() < 0.15:
                yield make_worklog(
                    entry_id,
                    None,
                    None,
                    is_deleted=True,
                    ticket_id=None,
                    member_id=None,
                    **fields,
                )
            else:
                started_at = self.moment() if self.random.random() < 0.95 else None
                minutes = self.pick([None, 0, 1, 1, 30, 30, 61, 600, 1440, 1441])
                fields |= {
                    "ticket_id": self.skewed_ticket(),
                    "member_id": self.skewed_member(),
                }
                yield make_worklog(entry_id, started_at, minutes, **fields)

    def timesheet_line(self, line_id):
        field_choices = [
            (["ada", " ADA ", '"cy"'], ["", "nobody", ' "ada"', 'a"da']),
            (["T-1", "t-1", '" T-2"'], ["T-999", '"T-1"x']),
            (
                ["2024-02-29", " 2024-03-01"],
                ["2023-02-29", "2024-3-1", "2024-03-01\n", "٢٠٢٤-03-01"],
            ),
            (
                ["0.01", "24.00", "007", "1.5", '"0.33"'],
                ["0", "24.01", ".5", "1.", "1e1", "1.234", "9" * 50],
            ),
            (
                ["", "C:\\", '"a, ""b"""', '"\\"', '"two\nlines"', '""'],
                ['"open', "a,b", '"a""', '"""'],
            ),
        ]
        line = ",".join(
            self.mostly_good(valid, invalid) for valid, invalid in field_choices
        )
        if self.random.random() < 0.08:
            header = "login,ticket_key,work_date,hours,note"
            line = self.pick(
                [
                    None,
                    "",
                    "  ",
                    "\t",
                    ",,,,",
                    "ada,T-1,2024-03-01,1",
                    header,
                    f" {header}",
                ]
            )
        return {
            "line_id": line_id,
            "file_name": f"upload-{line_id // 50}.csv",
            "raw_line": line,
        }

    def messages(self):
        field_choices = {
            "ref": (
                ["hot"] * 10 + [f"r{index}" for index in range(20)] + [" r1", "R1"],
                ["", 7, None, ["r1"]],
            ),
            "version": (
                [1, 2, 3, 3, 2**31 - 1],
                [0, -1, "2", 2.0, 2**31, 10**30, True],
            ),
            "action": (["upsert", "upsert", "delete"], ["Upsert", "", None]),
            "board": (["AA", "BB", "17"], ["aa", 17, None]),
            "title": (["", "größe \n🙂"], [404, None, {"text": "x"}]),
            "requester": (
                [{"email": "made-up@mail.example"}],
                [{"email": 5}, '{"email": "x"}', [], None],
            ),
        }
        payloads = [
            {name: self.mostly_good(*values) for name, values in field_choices.items()}
            for _ in range(200)
        ]
        raw_payloads = [*MALFORMED_PAYLOADS, *map(json.dumps, payloads)]
        return [
            {"message_id": n, "received_at": self.moment(), "payload": text}
            for n, text in enumerate(raw_payloads)
        ]

    def sales(self):
        prices = [
            0.125,
            -0.125,
            1.005,
            19.99,
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        customer_keys = [0, 0, 1, 3, 4, 9, None]
        orders = [
            {"o_custkey": self.pick(customer_keys), "o_totalprice": self.pick(prices)}
            for _ in range(80)
        ]
        return {
            "region": [
                {"r_regionkey": key, "r_name": name}
                for key, name in enumerate(["WEST", "EAST", "NORTH"])
            ],
            "nation": [{"n_nationkey": key, "n_regionkey": key} for key in range(4)],
            "customer": [
                {"c_custkey": key, "c_nationkey": nation}
                for key, nation in enumerate([0, 1, 2, 3, None])
            ],
            "orders": [
                {"o_orderkey": key, **order}
                for key, order in enumerate([*orders, {"o_custkey": 2}])
            ],
        }
