"""Small test tables covering the edge cases and data quality issues that the jobs must handle.

All messages, senders, phone numbers, links and corrupt files in this module are synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from luresift.sources import tables
from tests import brute_force
from tests.support import moment, write_rows

SCAM_TEXTS = [
    "URGENT: wallet KYC pending, account locked. Ring 9000000017 now",
    "Share the six digit OTP to keep your card active, or ring 9000000017",
    "You won a lucky draw, claim at https://Prize.Example/c and HTTP://www.m.prize.example./x",
    "Cashback waiting, open the link below and pay via UPI: bit.ly/zz9",
    "Parcel on hold, pay fee at tinyurl.com/xyz today only. Ring 7000000009",
    "Confirm your UPI-PIN or wallet will suspend http://?=!",
    "आपका खाता बंद होगा, अभी 9000000025 पर कॉल करें",
    "आपका KYCको OTP share करें और account unlock करें 6९९९९९९९९९",
    "உங்கள் கணக்கு நிறுத்தப்படும், உடனே 9000000033 அழைக்கவும்",
    "మీ KYC అప్\N{ZERO WIDTH NON-JOINER}డేట్ click here: www.kyc.example/u",
    "last\rchance 🎉 contact 7000000009 or 8000000008, 7000000009 or 98000000012",
    "Never disclose your cvv2 or CVV, winner. See http://notprize.example",
]
LEGIT_TEXTS = [
    "Rs 250.00 paid to Corner Store, ref 000123, balance Rs 900",
    ' Your code is 482913,\r\n"valid" ten minutes \\ do not disclose\N{NO-BREAK SPACE}',
    "Train seat B2 45 is booked, happy journey",
    "train seat b2 45 is booked happy journey",
    "Accounts suspended last year were restored. Visit us, you know",
    "Cafe\N{COMBINING ACUTE ACCENT} ½ price, ＯＦＦＥＲ on 2² cups\nClick\nhere",
    "आपके खाते में पांच सौ रुपये जमा हुए।",
    "Payment வெற்றி, balance 900 ரூபாய் available",
    "మీ ఖాతాలో ఐదు వందలు జమ అయ్యాయి",
    "ನಿಮ್ಮ ಖಾತೆಗೆ ಹಣ ಬಂದಿದೆ from Corner Store",
    "તમારા ખાતામાં રકમ જમા",
    "আপনার টাকা জমা হয়েছে",
    "ok " * 400,
    "a",
]
WORDLESS_TEXTS = ["!!! 🙏", "\N{ZERO WIDTH SPACE}"]
BLANK_TEXTS = [None, "", " \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\n"]

SENDERS = [
    *(
        "9876543210",
        "9876500000",
        "5876543210",
        "6९९९९९९९९९",
        "+919876543210",
        "567676",
        "1234567",
    ),
    *(
        "VM-ACMEBK",
        " vm-acmebk\N{NO-BREAK SPACE}",
        "VM-NEWCO",
        "XX-ACMEBK",
        "XX-NOBODY",
        "VM-12ZIP9",
        "AD-GONE",
    ),
    *(
        "ACMEBK",
        "ACMEBKZIP",
        "UNZIP",
        "NEWCO",
        "GONE",
        "AC ME",
        "VM-",
        "VM-ACME-BK",
        "   ",
        None,
    ),
]

REGISTRY = [
    ("ACMEBK", "Acme Bank", "bank"),
    ("ACME", "Acme Bank", None),
    ("ZIP", None, "wallet"),
    ("UNZ", "Unz Tel", "telecom"),
    ("GONE", "Gone Pay", "wallet"),
    ("IDLE", "Idle Mart", "shop"),
]

REGISTRY_CHANGES = [
    (1, " newco ", "upsert", "New Co", "shop", moment(1)),
    (1, " newco ", "upsert", "New Co", "shop", moment(1)),
    (2, "NEWCO", "delete", None, None, moment(2, hours=1)),
    (3, "NEWCO", "upsert", "New Co", None, moment(3, hours=1)),
    (5, "GONE", "delete", None, None, moment(2)),
    (4, "GONE", "upsert", "Gone Pay", "bank", moment(2)),
    (6, "GONE", "upsert", "Reported late", "bank", moment(1)),
    (7, "ZIP", "delete", None, None, moment(1, hours=1)),
    (8, "ACME", "upsert", None, "bank", moment(-30)),
    (9, "NEVER", "delete", None, None, moment(0)),
    (10, "NO BODY", "upsert", "x", "x", moment(0)),
    (11, None, "upsert", "x", "x", moment(0)),
    (12, "NOBODY", "UPSERT", "x", "x", moment(0)),
    (13, "NOBODY", None, "x", "x", moment(0)),
    (14, "NOBODY", "upsert", "x", "x", None),
]

HOST_CHECKS = [
    (1, " Prize.Example\t", "clean", moment(-2)),
    (3, "prize.example", "malicious", moment(9)),
    (3, "prize.example", "malicious", moment(9)),
    (2, "prize.example", "suspicious", moment(9)),
    (4, "prize.example", None, moment(10)),
    (5, "m.prize.example", None, moment(0)),
    (6, "kyc.example", "suspicious", moment(0)),
    (7, "ly", "clean", moment(0)),
    (8, "bit.ly", "suspicious", moment(-1)),
    (9, None, "malicious", moment(0)),
    (10, " ", "malicious", moment(0)),
    (11, "hotprize.example", "malicious", moment(0)),
    (12, "nötprizé.example", "clean", moment(0)),
]

FEED_SOURCES = [
    ("scripts", -1, "msg", "label", "ham", "spam", True),
    ("roman", 2, "v2", "v1", "ham", "spam", False),
    ("curated", 2, "Body", "Class", "genuine", "fraud", False),
    ("silent", 9, "msg", "label", "ham", "spam", False),
]

_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FEED_CONTENTS = [
    (
        "scripts",
        f"{_BOM}Msg,Label,x\r\nइनाम जीता now, SPAM ,1\r\n\r\na,ham\r\nసరే,Ham,1,2\r\nவா,ham".encode(),
    ),
    (
        "scripts",
        "MSG,label,Msg\nfirst,spam,आख़िरी\n,ham,\nx,maybe,नमस्ते\nx,,नमस्ते\n".encode(),
    ),
    (
        "roman",
        'v1,v2\nham,caf\xe9 \xa3 5\nspam,"two\r\nlines, ""quoted"""\nham,\xa0\nham\n \n'.encode(
            "latin-1"
        ),
    ),
    (
        "roman",
        f'v2,v1,v2\n"a"b"c,ham,no\nsay "hi",ham\nlone\rreturn,spam\n"{LEGIT_TEXTS[2]}",spam\n"",ham'.encode(),
    ),
    (
        "roman",
        "v1,v2\nham,इनाम जीता now\nham,twice\nspam,twice\nham,one,\nham,last\r".encode(),
    ),
    (
        "curated",
        b'\n\n"class","BODY"\nfraud,twice\nFraud, send the PIN \ngenuine,see you soon\n',
    ),
    ("roman", b"\xef\xbb\xbfv1,v2\nham,marked but not UTF-8 \xff\n"),
    ("roman", b'v1,v2\nham,fine\nspam,"cut off'),
    ("roman", b'v1,v2\nspam,"cut after a doubled quote""'),
    ("roman", b"v1,v2\n"),
    ("roman", b"<html>Try later</html>"),
    ("roman", b"\r\n\n"),
    ("roman", b""),
    ("roman", None),
    ("Roman", b"v1,v2\nham,unknown source\n"),
]
FEED_FILES = [
    (2**40 - 7 * i, source, "export.csv", moment(hours=i), content)
    for i, (source, content) in enumerate([*_FEED_CONTENTS, _FEED_CONTENTS[4]])
]


def _generate_inbox(rng: random.Random) -> list[tuple]:
    """Generate inbox rows with coarse timestamps, so ties and gaps of exactly 10 and 30 minutes are common."""
    texts = [*SCAM_TEXTS, *SCAM_TEXTS, *LEGIT_TEXTS, *WORDLESS_TEXTS, *BLANK_TEXTS]
    rows = []
    for sms_id in rng.sample(range(-(2**40), 2**40), 500):
        arrived_at = moment(
            rng.randrange(5), minutes=rng.choice([*range(0, 180, 10), 1420, 1430])
        )
        delay = rng.choice([0, 0, 0, 0, 10, 20, 30, 1440, 4000, -60, None])
        sent_at = (
            None if delay is None else arrived_at - (moment(minutes=delay) - moment())
        )
        sender = SENDERS[0] if rng.random() < 1 / 3 else rng.choice(SENDERS)
        text = rng.choice(texts)
        if text in SCAM_TEXTS and rng.random() < 0.2:
            text += f" ref{rng.randrange(5)}"
        rows.append(
            (sms_id, rng.choice([None, *range(8)]), sender, text, sent_at, arrived_at)
        )
    rows += [*rng.sample(rows, 40), *[rows[0]] * 100]
    rng.shuffle(rows)
    return rows


def _generate_labelled_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for msg_id in [-(2**63), 2**63 - 1, *rng.sample(range(10**12), 158)]:
        label = rng.randrange(2)
        text = rng.choice(
            SCAM_TEXTS if label else [*LEGIT_TEXTS, *WORDLESS_TEXTS, *BLANK_TEXTS]
        )
        if text and rng.random() < 0.6:
            text += f" ref{rng.randrange(50)}"
        label = rng.choices([label, 1 - label, None, 2], [30, 2, 1, 1])[0]
        rows.append(
            (
                msg_id,
                text,
                label,
                rng.choice(
                    ["English", "English", "Hindi", "hindi", "unknown", "", None]
                ),
            )
        )
    return rows


def _generate_reviews(rng: random.Random) -> list[tuple]:
    sms_ids = [17, *(row[0] for row in rng.sample(INBOX, 60))]
    labels = [0, 0, 1, 1, None, 2]
    rows = [
        (
            review_id,
            rng.choice(sms_ids),
            review_id % 5,
            rng.choice(labels),
            moment(6, minutes=rng.randrange(3)),
        )
        for review_id in rng.sample(range(10**10), 120)
    ]
    return rows + rows[:10]


def _generate_model_terms() -> list[tuple]:
    """Generate model terms with unordered feature IDs. The model is deliberately weak so some scores are uncertain."""
    examples = [
        *((text, 1) for text in SCAM_TEXTS[:-2]),
        *((text, 0) for text in LEGIT_TEXTS[:-4]),
    ]
    model = brute_force.fit(examples, limits={"word": 150, "char": 900})
    rows = [(*key, model.idf[key], float(model.coef[key])) for key in model.idf]
    rows += [
        ("char", "k o", 1.0, 0.1),
        ("char", "  ", 1.0, 0.1),
        ("intercept", "", 1.0, float(model.intercept)),
    ]
    feature_ids = random.Random(4).sample(range(2**35), len(rows))
    return [
        (feature_id, *row) for feature_id, row in zip(feature_ids, rows, strict=True)
    ]


INBOX = _generate_inbox(random.Random(1))
LABELLED = _generate_labelled_rows(random.Random(2))
REVIEWS = _generate_reviews(random.Random(3))
MODEL_TERMS = _generate_model_terms()

_ROWS = {
    tables.INBOX: INBOX,
    tables.LABELLED: LABELLED,
    tables.FEED_SOURCES: FEED_SOURCES,
    tables.FEED_FILES: FEED_FILES,
    tables.MODEL_TERMS: MODEL_TERMS,
    tables.REGISTRY: REGISTRY,
    tables.REGISTRY_CHANGES: REGISTRY_CHANGES,
    tables.HOST_CHECKS: HOST_CHECKS,
    tables.REVIEWS: REVIEWS,
}


def write_tables(data_dir: Path) -> str:
    for table, rows in _ROWS.items():
        write_rows(table, rows, table.under(str(data_dir)))
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table, rows in _ROWS.items():
        write_rows(
            table,
            rows[-1:] if table is tables.MODEL_TERMS else [],
            table.under(str(data_dir)),
        )
    return str(data_dir)
