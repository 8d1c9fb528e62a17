"""Edge-case rows for every input table. All values are synthetic, and the malformed ones are intentional.

Rows are sampled from small pools, so key collisions, timestamp ties and alias cycles are far more common than in
real data. Only the tables' guarantees are preserved: which columns are non-null, and which rows are duplicates.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NORMALIZED_NAMES = """example.odd www.example.odd mail.example.odd exampel.odd examples.co.odd exmple.odd eexample.odd
    axample.odd example.co.odd aaaaab.odd aaaab.odd aaaaaa.odd a.b.wild.odd b.wild.odd www.wild.odd co.odd odd
    nosuffix host.odd mx.host.odd""".split()
UNNORMALIZED_NAMES = [
    "Example.ODD.",
    " example.odd",
    "ex_ample.odd..",
    "münchen.odd",
    ".odd",
    "a..odd",
    "odd._",
    "",
    ".",
]
NAMES = NORMALIZED_NAMES + UNNORMALIZED_NAMES
HOSTS = [f"{name}." for name in NORMALIZED_NAMES] + [
    "MX.Host.ODD.",
    "parking.host.odd",
    "gone.odd.",
]
ADDRESSES = [
    "0.0.0.0",
    "0.0.255.255",
    "0.1.0.0",
    "0.255.255.255",
    "1.0.0.0",
    "3.33.130.190",
    "255.255.255.255",
]
NUMBERS = [
    0,
    1,
    15,
    16,
    65535,
    65536,
    2**24 - 1,
    2**24,
    2**25 + 5,
    2**32 - 2,
    2**32 - 1,
    None,
]
ADDRESS_LISTS = [
    *ADDRESSES,
    "1.0.0.0, 0.0.0.0",
    "0.0.0.0,1.0.0.0,",
    "01.0.0.0",
    "1.0.0.256",
    "::1",
    "None",
    "",
    None,
]
SERVER_LISTS = [
    "a.host.odd,b.host.odd",
    " B.host.odd., a.host.odd",
    "ns.sedo.odd",
    "odd,,.",
    "No Result",
    "",
    None,
]
SUFFIXES = ["odd", "co.odd", "o.odd", "x.co.odd", "ODD", ".odd", "", None]
STATUSES = ["OK", "Parked Domain", "Spam Trap", "spam trap", "", None]
WORDS = ["alpha", 'Ünï, "quoted"', " spaced ", "Unknown", "None", "", None]
FLAGS = [0, 1, -1, 2, None]
EMAILS = [
    "a@example.odd",
    " A@Example.ODD. ",
    "a b@host.odd",
    "@host.odd",
    "a@..",
    "a@b@odd",
    "1",
    "",
    None,
]

# 02:30 on this day does not exist in the time zone of the test session.
_DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
_BASE_TIMESTAMP = datetime(2024, 1, 1, 23, 30)
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 30, 60, 48 * 60, 48 * 60 + 30)
]
TIMESTAMPS = [
    _DST_GAP_TIMESTAMP,
    *(
        _BASE_TIMESTAMP + offset + timedelta(microseconds=micros)
        for offset in _TIME_OFFSETS
        for micros in (0, 1)
    ),
]
DAYS = [date(2024, 1, day) for day in (1, 2, 4, 5, 8)]

TEXTS = [
    '"v=spf1 -all"',
    '"V=SPF1  -all "',
    '"v=spf1"',
    '"v=spf10 -all"',
    '"v=spf1 include:example.odd ~include:host.odd. " "a/24 mx:x ?all -all"',
    '"v=spf1 include: include:. --include:odd redirect=exampel.odd ip4:1.0.0.0 allow"',
    '"v=spf1 +include:gone.odd include:aaaab.odd all"',
    '"v=DMARC1; p=reject"',
    '"junk; v = dmarc1 ;sp=none; p=quarantine; p=none; pct=050; rua=a, ,b"',
    '"v=DMARC1;p=other;pct=101;rua="',
    '"p=reject; v=DMARC1"',
    '""',
]
RECORDS = {
    "A": ADDRESSES,
    "NS": HOSTS,
    "CNAME": HOSTS,
    "PTR": HOSTS,
    "MX": [
        "0 .",
        *(f"{preference} {host}" for preference in (5, 10) for host in HOSTS[-6:]),
    ],
    "TXT": TEXTS,
}
BODIES = [
    "<title>Welcome to Example.odd, friend</title>",
    f"<title>&#{'9' * 5000};</title><meta name=description content='&#{'0' * 5000}65;'>",
    "<title></title><meta property='og:title' content='unused'>window.park",
    "<META PROPERTY=og:title><meta name=Description content='caf&eacute; &amp; bar'>",
    "<!-- <title>hidden</title> --><script>'<title>coded</title>'</script>domain for sale",
    "The domain name example.odd is for sale<meta property=description>",
    f"<title>{'😀é, ' * 40}</title>",
    "<html><meta name=description content='cut off",
    " ",
    "",
    None,
]
FEED_FILES = [
    ("odd-full-0", "full", date(2023, 12, 1)),
    ("odd full 1", "full", date(2024, 1, 1)),
    ("odd-daily-0", "daily", date(2023, 11, 30)),
    ("odd-daily-1", "daily", date(2023, 12, 1)),
    ("odd-daily-2", "daily", date(2023, 12, 31)),
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ";;;;;;",
    ";;;;;;;;",
    'a"b;;;;;;;',
    '"a"b;;;;;;;',
    'a;;;;;;;"open',
    ' "a";;;;;;;',
]

_FIRST_ID = 2**40


class _RowGenerator:
    """Generates random rows for each table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rows(self, count: int, id_column: str | None, **pools: list) -> list[dict]:
        sampled_rows = [
            {name: self.random.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return (
            [
                row | {id_column: _FIRST_ID + index}
                for index, row in enumerate(sampled_rows)
            ]
            if id_column
            else sampled_rows
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 3)

    def feed_line(self) -> str:
        def format_csv_field(value: str | None) -> str:
            text = value or ""
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(';"') or self.random.random() < 0.5
                else text
            )

        pools = (
            NAMES,
            SERVER_LISTS,
            ADDRESS_LISTS,
            WORDS,
            ["a;b", '";"', '"', "$1\\"],
            EMAILS,
            ["7", None],
            WORDS,
        )
        return ";".join(format_csv_field(self.random.choice(pool)) for pool in pools)

    def feed_lines(self) -> list[dict]:
        lines = self.rows(
            150,
            "line_id",
            file=FEED_FILES,
            line=[*MALFORMED_LINES, *(self.feed_line() for _ in range(60))],
        )
        return [
            row
            | dict(zip(("file_name", "kind", "feed_date"), row["file"], strict=True))
            for row in lines
        ]

    def domain_feed(self) -> list[dict]:
        hosting = {
            "domain": [*NAMES, None],
            "ns": SERVER_LISTS,
            "ip": ADDRESS_LISTS,
            "country_dm": WORDS,
        }
        contacts = {
            "email": EMAILS + [None] * 30,
            "phone": ["1", " 2 ", "2", ""] + [None] * 30,
        }
        return self.with_copies(
            self.rows(
                90,
                "row_id",
                feed_date=DAYS,
                landed_at=TIMESTAMPS,
                **hosting,
                **contacts,
            )
        )

    def dns_answers(self) -> list[dict]:
        ptr_names = [
            ".".join([*address.split(".")[::-1], "in-addr.arpa"])
            for address in ADDRESSES
        ]
        prefixes = {
            "TXT": ["", "", "_dmarc.", "mail.", "_dmarc.mail.", "default._bimi."],
            "PTR": [""],
        }
        statuses = ["ok"] * 6 + ["nxdomain", "noanswer", "timeout", "servfail"]
        rows = []
        for lookup in self.rows(
            900,
            "lookup_id",
            qtype=[*RECORDS, "TXT"],
            status=statuses,
            asked_at=TIMESTAMPS,
        ):
            qtype = lookup["qtype"]
            prefix = self.random.choice(prefixes.get(qtype, ["", "", "www.", "mail."]))
            qname = prefix + self.random.choice(
                ptr_names if qtype == "PTR" else NORMALIZED_NAMES
            )
            records = self.random.choices(
                [*RECORDS[qtype], None], k=self.random.choice([1, 1, 2, 3])
            )
            rows += [
                lookup | {"qname": qname, "pos": pos, "rdata": record}
                for pos, record in enumerate(records)
            ]
        return self.with_copies(rows)

    def dns_profiles(self) -> list[dict]:
        mail_domains = [
            "host.odd",
            "Host.odd",
            "example.odd",
            "gone.odd",
            "None",
            "",
            None,
        ]
        shared_pools = {
            "domain": NAMES,
            "ns": SERVER_LISTS,
            "suffix": SUFFIXES,
            "refresh_date": [*TIMESTAMPS, None],
        }
        shared_pools |= {
            "a": ADDRESS_LISTS,
            "www": ADDRESS_LISTS,
            "ip_int": NUMBERS,
            "www_cname": ["park", "none", None],
        }
        shared_pools |= {
            "mx": ["0:", "5: host.odd", "None", None],
            "mx_domain": mail_domains,
            "mx_suffix": SUFFIXES,
        }
        shared_pools |= {
            "spf": ["v=spf1 -all", "v=spf1", "None", "No SPF", None],
            "dmarc": WORDS,
        }
        shared_pools |= {
            "ptr": ["parked.odd", "host.odd", "None", None],
            "mail_mx_domain": mail_domains,
        }
        feed_pools = {"ip": ADDRESS_LISTS, "country_dm": WORDS}
        layouts = {
            "clean": {},
            "daily": feed_pools | {"ns1": SERVER_LISTS},
            "refresh": feed_pools | {"bimi": WORDS},
        }
        rows = []
        for layout, layout_pools in layouts.items():
            rows += self.rows(
                50,
                None,
                layout=[layout],
                shard=[f"{layout}/odd 1", f"{layout}=2"],
                **shared_pools,
                **layout_pools,
            )
        self.random.shuffle(rows)
        return self.with_copies(
            [row | {"profile_id": _FIRST_ID + index} for index, row in enumerate(rows)]
        )

    def http_responses(self) -> list[dict]:
        error_kinds = [None] * 8 + [
            "connect",
            "connect_timeout",
            "request",
            "http_status",
            "other",
            "new kind",
        ]
        outcomes = {
            "http_status": [200, 200, 404, None],
            "error_kind": error_kinds,
            "error": WORDS,
            "body": BODIES,
        }
        rows = self.rows(
            160, "fetch_id", domain=[*NAMES, None], fetched_at=TIMESTAMPS, **outcomes
        )
        return self.with_copies(
            [row | {"url": f"https://{row['domain']}"} for row in rows]
        )

    def translations(self) -> list[dict]:
        texts = [
            "no title no description",
            "no title none",
            "none café & bar",
            " no description",
            "",
        ]
        return self.rows(
            12, None, text=texts, language=["en", "de", "fr", None], translation=WORDS
        )

    def domain_lists(self) -> list[dict]:
        pools = {
            "top_domain_rank": [1, 2, None],
            "wm_country": WORDS,
            "wm_group": WORDS,
            "is_webmail": FLAGS,
        }
        list_names = ["phishing", "malware", "phishing", "malware", "top", "webmail"]
        return self.rows(
            50, "entry_id", list_name=list_names, domain=[*NAMES, None], **pools
        )

    def create_dates(self) -> list[dict]:
        dates = [
            *TIMESTAMPS,
            datetime(2024, 1, 2),
            datetime(2030, 1, 1),
            datetime(1969, 12, 31, 23),
            None,
        ]
        return self.with_copies(
            self.rows(40, None, domain=[*NAMES, None], create_date=dates)
        )

    def mx_lookup(self) -> list[dict]:
        pools = {
            "mbp": WORDS,
            "type": WORDS,
            "country": WORDS,
            "mx_status_flag": STATUSES,
        }
        flags = dict.fromkeys(("is_mailable", "is_disposable", "is_known_mbp"), FLAGS)
        rows = self.rows(
            8,
            None,
            kind=["provider"],
            mx_key=["host.odd", "EXAMPLE.odd", "", None],
            **pools,
            **flags,
        )
        rows += self.rows(
            4, None, kind=["suffix"], mx_key=["co.odd", "", None], **pools
        )
        return [row | {"entry_id": _FIRST_ID - index} for index, row in enumerate(rows)]

    def asn_ranges(self) -> list[dict]:
        return self.rows(
            30,
            "range_id",
            start_int=NUMBERS,
            end_int=NUMBERS,
            isp=WORDS,
            isp_country=WORDS,
        )

    def tld_lookup(self) -> list[dict]:
        return self.rows(
            9, "entry_id", tld1=SUFFIXES, tld_country=WORDS, tld_manager=WORDS
        )

    def suffix_rules(self) -> list[dict]:
        kind_by_rule = {
            "odd": "exact",
            "co.odd": "exact",
            "wild.odd": "wildcard",
            "www.wild.odd": "exception",
        }
        return [
            {"rule": rule, "kind": kind, "is_private": False}
            for rule, kind in kind_by_rule.items()
        ]


TABLES = """feed_lines domain_feed dns_answers dns_profiles http_responses translations domain_lists create_dates
    mx_lookup asn_ranges tld_lookup suffix_rules""".split()


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write each sample table with edge-case rows added, shuffled and split into two files."""
    generator = _RowGenerator(seed)
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(getattr(generator, name)(), table.schema)]
        )
        shuffled_indices = generator.random.sample(range(len(table)), len(table))
        (output_dir / f"{name}.parquet").mkdir()
        for part in (0, 1):
            pq.write_table(
                table.take(shuffled_indices[part::2]),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(sample_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each sample table, preserving its schema."""
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
