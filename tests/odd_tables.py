"""Generate small input tables of mostly edge-case rows. All data is synthetic, and malformed values are intentional.

Low-cardinality keys and timestamps make duplicates, ties and boundary values common. Offsets have large gaps so that
the rows for a single key span many log blocks.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import accumulate, cycle

from matchloom.domain import POSITIONS, TIMELINE
from tests.builders import envelope, to_epoch_seconds, result, timeline

USERS = [f"00000000-0000-4000-8000-00000000000{digit}" for digit in "12Aa"] + [
    "",
    "not a uuid",
]
ACCOUNTS = [f"p{i}" for i in range(16)] + ["", "P1", "p1 ", "ü/ +*~", "￮", "😀"]
VALID_IDS = [f"{server}_{i:010}" for server in ("KR", "EUW1") for i in range(12)]
MATCH_IDS = VALID_IDS + [
    "",
    "kr_0000000001",
    "KR_0000000001\n",
    "KR_000000000١",
    "EUW_0000000001",
    "KR_000000001",
]
NAMES = ["a#b", "A#b", "a#", "#", "ab", "a#b#c", "名前 x#0*~+", " a#b", ""]
SERVERS = ["EUW1", "RU", "KR", "NA1", "VN2", "euw1", ""]
TIMESTAMPS = [
    "2024-06-30T23:59:59",
    "2024-07-01T00:00:00",
    "2024-07-31T23:59:59",
    "2024-08-31T23:58:30",
    "2024-09-08T00:30:00",
    "2024-12-31T23:00:00",
    "2025-01-01T00:00:00",
    "2025-03-01T00:00:00",
    "2025-04-06T02:59:59",
]
COUNTS = "kills deaths assists damageDealt damageDealtToBuildings goldEarned goldSpent minionsKilled level".split()
OPTIONAL_COUNTS = ["visionScore", "minionsConceded", "secondsDead"]
SCHEMAS = [
    (0, "match-data", "{}"),
    (1, "match-data", "{ }"),
    (2**32 - 1, "match-data", "{}"),
    (3, "other", "{}"),
]
HEADERS = [
    b"",
    b"\0\0\0",
    b"\1\0\0\0\0",
    *(bytes([0, 0, 0, 0, schema_id]) for schema_id in range(4)),
    b"\0\xff\xff\xff\xff",
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"participants": [], "frames": []}',
    '{"participants": "x", "frames": {"t": 0}}',
    '{"participants": [{"slot": 1',
    "{'participants': [{}], 'frames': [{}]}",
    json.dumps(result()) + " trailing",
    json.dumps(result()) * 2,
    json.dumps([result()]),
]


def make_edge_case_tables(seed):
    """Return every input table except the raw records, as lists of row dicts keyed by table name."""
    generator = _RowGenerator(seed)
    players = [
        generator.player(puuid) for puuid in ACCOUNTS if generator.random() < 0.85
    ]
    match_statuses = [
        {
            "match_id": match_id,
            "status": generator.choice(
                ["QUEUED", "QUEUED", "DOWNLOADED", "queued", "", None]
            ),
        }
        for match_id in MATCH_IDS
        if generator.random() < 0.6
    ]
    player_matches = [
        {"match_id": match["match_id"], "puuid": player["puuid"]}
        for match in match_statuses[1::3]
        for player in generator.sample(players, generator.randint(1, len(players)))
    ]
    envelopes = [generator.envelope(offset) for offset in generator.offsets(260)]
    download_statuses = [generator.status(offset) for offset in generator.offsets(250)]
    for i, (fetched, status) in enumerate(zip(envelopes[::4], download_statuses[::4])):
        fetched["user_id"] = status["user_id"] = f"one-time user {i}"
    tasks = [
        generator.task(task_id, generator.choice(envelopes))
        for task_id in generator.offsets(300)
    ]
    attempts = [
        generator.attempt(task["task_id"], attempt_no)
        for task in tasks
        for attempt_no in generator.sample(range(1, 6), generator.randint(0, 3))
    ]
    valid_fields = {
        "queue_name": "match",
        "region": "sea",
        "user_id": USERS[1],
        "puuid": "p1",
        "data_type": TIMELINE,
    }
    for task, match_id in zip(tasks[:40], cycle(VALID_IDS)):
        tasks.append(
            {
                **task,
                **valid_fields,
                "task_id": tasks[-1]["task_id"] + 1,
                "match_id": match_id,
            }
        )
    return {
        "match_envelopes": envelopes,
        "player_events": [generator.event(offset) for offset in generator.offsets(400)],
        "download_requests": [
            generator.request(offset) for offset in generator.offsets(120)
        ],
        "download_statuses": download_statuses,
        "players": players,
        "match_status": match_statuses,
        "player_match": player_matches,
        "catalog_calls": [
            generator.call(call_id) for call_id in generator.offsets(400)
        ],
        "match_listings": [generator.listing() for _ in range(500)],
        "queue_tasks": tasks,
        "fetch_attempts": generator.sample(
            attempts + attempts[::4], len(attempts + attempts[::4])
        ),
        "wire_messages": [
            generator.message(i, timestamp)
            for i, timestamp in enumerate(sorted(generator.times(200)))
        ],
        "wire_schemas": [
            dict(zip(("schema_id", "topic", "schema_json"), schema))
            for schema in SCHEMAS
        ],
    }


class _RowGenerator(random.Random):
    def offsets(self, count):
        return list(
            accumulate(
                (self.choice([1, 1, 1, 2, 90_000]) for _ in range(count - 1)),
                initial=-200_000,
            )
        )

    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def shift(self):
        return self.choice([0, 0, 1, 119, 120, 900, 3600, 3601, 7200, 86_400, 86_401])

    def second(self):
        return to_epoch_seconds(self.choice(TIMESTAMPS)) + self.shift()

    def time(self):
        start = datetime.fromisoformat(self.choice(TIMESTAMPS))
        return start + timedelta(
            seconds=self.shift(), microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def player(self, puuid):
        return {
            "puuid": puuid,
            "user_id": self.maybe(self.choice(USERS)),
            "riot_id": self.maybe(self.choice(NAMES)),
            "registered": self.choice([True, True, True, False, None]),
            "server": self.maybe(self.hot(SERVERS)),
        }

    def result(self):
        accounts = self.choice([ACCOUNTS[:10], self.sample(ACCOUNTS, 10)])
        max_value = self.choice([0, 4, 4, 4, 2**31 - 1])
        item_ids = [0, None, 9, 10, 11, 100, 101, 102, 103, 104]
        null_probability = self.choice([0.1, 1])

        def make_participant(slot):
            return {
                "puuid": accounts[slot - 1],
                "position": self.choice(
                    [POSITIONS[(slot - 1) % 5]] * 6 + ["MID", "mid", "", None]
                ),
                "championId": self.randint(0, 3),
                "itemIds": self.maybe(self.choices(item_ids, k=self.randint(0, 9))),
                **{name: self.randint(0, max_value) for name in COUNTS},
                **{
                    name: self.maybe(self.randint(0, max_value), null_probability)
                    for name in OPTIONAL_COUNTS
                },
            }

        team_ids = [None, "", "club", "Club", "klub é 😀"]
        payload = result(
            make_participant,
            gameStart=self.second(),
            durationS=self.choice([0, 59, 600, 900, 901, 1500]),
            winningTeam=self.choice([100, 100, 200, 200, 0, None]),
            team100Id=self.choice(team_ids),
            team200Id=self.choice(team_ids),
            frames="undeclared here",
        )
        self.shuffle(payload["participants"])
        return payload

    def timeline(self):
        frame_times = [
            0,
            *self.sample(
                [1, 59, 60, 599, 600, 601, 900, 901, 2000], self.randint(0, 6)
            ),
        ]
        self.shuffle(frame_times)
        max_value = self.choice([0, 1, 1000, 2**31 - 1])
        events = [
            {
                "t": self.choice([0, 5, 5, 900, 901]),
                "kind": self.choice(
                    ["BUILDING", "BUILDING", "DRAGON", "VOID", "OTHER"]
                ),
                "lane": self.choice(["TOP", "MID", "", None]),
                "slot": self.randint(0, 10),
                "assists": self.maybe(
                    self.choices(range(11), k=self.randint(0, 5)), 0.3
                ),
            }
            for _ in range(self.randint(0, 9))
        ]
        return timeline(
            {t: [self.randint(0, max_value) for _ in range(10)] for t in frame_times},
            events + events[:1],
        )

    def envelope(self, offset):
        row = envelope(
            offset,
            self.choice([self.result, self.timeline])(),
            self.maybe(self.hot(MATCH_IDS), 0.03),
            obtained_at=self.second(),
            user_id=self.hot(USERS),
        )
        edge_case_overrides = [
            {"payload": self.choice(BAD_PAYLOADS)},
            {"payload": self.choice(BAD_PAYLOADS)},
            {"payload": f" \r\n{row['payload']}\t\n"},
            {"data_type": self.choice(["postmatch", "BYTIME ", ""])},
            {"data_type": TIMELINE, "payload": json.dumps(timeline())},
        ]
        return {**row, **self.choice(edge_case_overrides + [{}] * 12)}

    def event(self, offset):
        return {
            "log_offset": offset,
            "event_time": self.maybe(self.time(), 0.05),
            "player": self.maybe(self.hot(["p1", "P1", ""]), 0.05),
            "team_position": self.maybe(self.hot(["MID", "TOP", "mid", ""]), 0.05),
            "champion": self.maybe(self.hot(["a", "a:b", ""]), 0.05),
            "metric": self.choice(
                [None, float("nan"), float("inf"), float("-inf"), 0.0, 1e15]
                + [self.random()] * 20
            ),
        }

    def request(self, offset):
        return {
            "log_offset": offset,
            "requested_at": self.time(),
            "user_id": self.hot(USERS),
            "riot_id": self.choice(NAMES),
            "server": self.hot(SERVERS),
            "puuid": self.choice([None, "", self.hot(ACCOUNTS), "stranger"]),
        }

    def times(self, count):
        return [self.time() for _ in range(count)]

    def message(self, index, timestamp):
        partition = self.randrange(3)
        return {
            "message_id": -index,
            "topic": self.choice(["download-status", "download-status", "match-data"]),
            "partition_no": partition,
            "partition_offset": index + 1_000 * partition,
            "appended_at": timestamp,
            "record_key": self.choice(
                [None, b"", b"a", b"A", b"\xff", b"\xfe", bytes([index // 20])]
            ),
            "record_bytes": self.choice(
                [None, b"", HEADERS[index % len(HEADERS)] + bytes([index])]
            ),
        }

    def status(self, offset):
        return {
            **self.request(offset),
            "logged_at": self.time(),
            "riot_id": self.hot(NAMES[:3]),
            "status": self.hot(["PROCESSING", "COMPLETED", "FAILED", "processing"]),
            "epoch_time": self.choice(
                [-1, 0, 99_999_999_999, 100_000_000_000, 2**63 - 1, self.second()]
            ),
            "failure_reason": self.choice(
                [None, None, "TIMEOUT", "NOT_FOUND", "timeout", ""]
            ),
        }

    def call(self, call_id):
        return {
            "call_id": call_id,
            "called_at": self.time(),
            "call_type": self.choice(
                [
                    "lookup",
                    "players",
                    "insert",
                    "insert",
                    "mark",
                    "mark",
                    "delete",
                    "Delete",
                ]
            ),
            "match_id": self.maybe(self.hot(MATCH_IDS), 0.05),
            "status": self.hot(["QUEUED", "DOWNLOADED", " ", "", None]),
        }

    def listing(self):
        return {
            "puuid": self.hot(ACCOUNTS),
            "match_id": self.choice([*MATCH_IDS, "KR_9999999999"]),
            "game_start": self.choice([None, -1, 0] + [self.second()] * 20),
            "queue_id": self.choice([420] * 8 + [440, None]),
            "match_type": self.choice(["ranked"] * 8 + ["Ranked", None]),
        }

    def task(self, task_id, fetched):
        def make_time_bound():
            return self.choice(
                [None, -(2**63), -1, 0, self.second() * 1000, 2**63 - 1]
                + [self.second()] * 6
            )

        base_time = datetime(
            1970, 1, 1, microsecond=self.choice([0, 999_999])
        ) + timedelta(seconds=fetched["obtained_at"])
        return {
            "task_id": task_id,
            "pushed_at": base_time
            - timedelta(seconds=self.choice([-1, 0, 10, 3600, 3601])),
            "taken_at": self.maybe(self.time(), 0.6),
            "region": self.hot(
                ["europe", "asia", "sea", "esports", "Europe", "", None]
            ),
            "queue_name": self.hot(
                ["match", "matchIds", "matchIds", "riotId", "Match", None]
            ),
            "origin": self.choice(["planner", "manual"]),
            "puuid": self.maybe(self.hot(ACCOUNTS)),
            "riot_id": self.maybe(self.choice(NAMES)),
            "start_ts": make_time_bound(),
            "end_ts": make_time_bound(),
            **{
                name: self.maybe(fetched[name], 0.05)
                for name in ("user_id", "match_id", "data_type")
            },
        }

    def attempt(self, task_id, attempt_no):
        return {
            "task_id": task_id,
            "attempt_no": attempt_no,
            "sent_at": self.time(),
            "region": self.hot(["europe", "asia", ""]),
            "route": "result",
            "http_status": self.hot(
                [200, 299, 300, 199, 404, 408, 429, 429, 429, 499, 500, None]
            ),
            "retry_after": self.choice(
                [None, "", "7", "7", "+7", "-7", "7\n", "1.5", "٧", "9" * 10, "9" * 19]
            ),
            "limit_type": self.choice(["application", "method", "Method", None]),
            "duration_ms": self.maybe(self.randint(0, 900), 0.4),
            "body": self.hot([' {"a": "é\\n"}\n', *BAD_PAYLOADS]),
        }
