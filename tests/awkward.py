"""A small synthetic warehouse of edge cases: ties, boundary values and deliberately malformed input."""

import json
import random
from itertools import cycle

from tests.builders import (
    transcript_event,
    at,
    make_chunk,
    delivery_row,
    make_nonsilent_wav,
    recording_row,
    transcript_row,
    pii_item,
    transcript_json,
    upload_event,
    make_wav,
    word_item,
)

HOT_KEY = "ivr/hot.wav"
EDGE_CASE_KEYS = [
    "top.wav",
    "a/with space+plus%.wav",
    "a/réunion🎵.wav",
    "a/unredacted-x.wav",
    "a/redacted-y.wav",
    "redacted-z.wav",
    "a/x.json.wav",
    "a/.wav",
    "a/-redacted.wav",
    "a/_hidden.wav",
    "a//double.wav",
    "a/" + "long" * 62 + ".wav",
    "../outside.wav",
    "/absolute.wav",
    "a/../../climb.wav",
    "d.x/noext",
    "a/UPPER.WAV",
    "a/newline.wav\n",
    " ",
    "",
]
KEYS = [HOT_KEY, *EDGE_CASE_KEYS, *(f"{'abc'[n % 3]}/call-{n}.wav" for n in range(45))]
UTTERANCES = [
    "my name is Ada Quill and I am happy",
    "My name is Évo Ünal.",
    "card 4111 1111 1111 1111, thanks",
    "card 4111 1111 1111 1112 4111 1111 1111 1111",
    "account number 4111111111111111 is wrong",
    "PIN is 4111 1111 1111 1111",
    "try (202) 555-0143/202-555-0144 or +1 202-555-0143",
    "write 202-555-0143@example.com ADA@Example.com ada@example.com",
    "social 000-12-3456 000-12-3457",
    "é000-12-3457 x000-12-3458 000-12-3458é",
    "🎵 𠮷田 ￿ CVV 123 expires on 09/29 routing number 123456780",
    "I live at 42 Maple Street. Great but terrible",
    "One, two three! ten four five nine. okay six seven",
    "already [PII] and [PII]. here",
    "bad bad good PÉSIMO",
    "hello there",
]
TYPES = [
    "NAME",
    "PIN",
    "CREDIT_DEBIT_NUMBER",
    "CREDIT_DEBIT_NUMBER",
    "CREDIT_DEBIT_CVV",
    "CREDIT_DEBIT_EXPIRY",
    "pin",
]
BAD_TIMES = [None, "", "-1", "1.", ".5", "1e1", " 1", "1\n", "1,5", "1234567890", "١"]
LOOKALIKE_ITEMS = [
    {"x": {"alternatives": [{"content": "nested"}]}},
    {'x,"alternatives': [{"content": "under another name"}]},
    {"alternatives": [{"content": "beside a number"}, 5]},
    [{"alternatives": [{"content": "in a list"}]}],
    '{"alternatives":[{"content":"in a string"}]}',
    json.dumps(pii_item("3", "4", "PIN")),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "recordings": _recordings(rng),
        "transcript_files": _transcript_files(rng),
        "spoken_words": _with_duplicates(rng, _spoken_words(rng)),
        "object_events": _with_duplicates(rng, _object_events(rng)),
        "transcribe_requests": _transcribe_requests(rng),
        "analyze_requests": [
            (n, at(n), key)
            for n, key in enumerate([*KEYS, *[HOT_KEY] * 30, "top.wav ", "TOP.wav"])
        ],
        "mute_requests": _with_duplicates(rng, _mute_requests(rng)),
        "delivery_attempts": _with_duplicates(rng, _delivery_attempts(rng)),
        "reviewed_calls": _reviewed_calls(),
        "job_reviews": _job_reviews(rng),
        "documents": list(
            enumerate(
                [None, "", "pin 1234(202) 555-0143", "\n".join(UTTERANCES), *UTTERANCES]
            )
        ),
    }


def _random_key(rng):
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice([*KEYS, "missing.wav"])


def _with_duplicates(rng, rows):
    all_rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _random_wav(rng, bits, channels, rate):
    limit = 2 ** (bits - 4)
    levels = [0, 0, 1, -1, limit - 1, 1 - limit] * 5 + [limit, -limit, -8 * limit]
    samples = [rng.choice(levels) for _ in range(channels * (3 * rate + 1))]
    return make_wav(
        samples,
        rate,
        bits,
        channels,
        before=make_chunk(b"LIST", b"odd"),
        after=make_chunk(b"note", b"data"),
    )


def _recordings(rng):
    valid_wav = make_nonsilent_wav(1)
    invalid_wavs = [
        b"",
        b"RIFF",
        valid_wav[:12],
        valid_wav[:30],
        valid_wav[:-1],
        b"ID3" + valid_wav,
        make_wav([1], encoding=3),
        make_wav([1], rate=0),
    ]
    formats = cycle(
        [(16, 1, 200), (8, 1, 441), (24, 2, 250), (32, 1, 300), (8, 2, 100)]
    )
    contents = {key: _random_wav(rng, *next(formats)) for key in KEYS[:-4]}
    contents.update(zip(KEYS[-13:-4], [*invalid_wavs, make_wav([])]))
    for key in KEYS[21::2]:
        original = contents.get(key, valid_wav)
        contents[key.replace(".wav", "-redacted.wav")] = rng.choice(
            [original, original, make_wav([0] * 601, 200), b"junk"]
        )
    for suffix_count in (0, 1, 2, 4, 5):
        contents[f"loop/a.b{'-redacted' * suffix_count}.wav"] = contents[
            f"loop/.c{'-redacted' * suffix_count}"
        ] = contents[HOT_KEY]
    contents.update({f"queue/{n}.wav": valid_wav for n in range(60)})
    return [
        recording_row(key, content, rng.randrange(3))
        for key, content in contents.items()
    ]


def _items(rng):
    def random_time():
        return (
            rng.choice(BAD_TIMES)
            if rng.random() < 0.02
            else rng.choice([0, 0.4, 0.7, 1.0005, 1.2, 2, 31.2, 32])
        )

    def random_pii_item():
        start, end = random_time(), random_time()
        if all(isinstance(t, int | float) for t in (start, end)):
            start, end = map(str, sorted((start, end), reverse=rng.random() < 0.02))
        confidence = rng.choice(["0.5", "0.7", "0.95", 0.8, 1, "high", "NaN", None])
        item = pii_item(
            start,
            end,
            *rng.sample([*TYPES, None], rng.choice([0, 1, 1, 1, 2])),
            confidence=confidence,
        )
        item["alternatives"] += rng.choice(
            [[], [], [], [{"content": "[PII]"}], [{"content": "pie"}]]
        )
        item["alternatives"].sort(key=lambda _: rng.random())
        return item

    words = ["Hello", "my", "IS", "great", "awful", ".", "[pii]", 'a"b\\c/é']
    pii_fraction = rng.choice([0, 0.5, 0.5])
    return [
        (
            random_pii_item()
            if rng.random() < pii_fraction
            else word_item(rng.choice(words), "0.1", "0.2")
        )
        for _ in range(9)
    ]


def _transcript_files(rng):
    valid_body = transcript_json(
        [word_item("my"), word_item("pin"), pii_item("0.5", "1.001", "PIN")]
    )
    edge_case_bodies = [
        "",
        "null",
        "{}",
        f"[{valid_body}]",
        valid_body + " trailing",
        valid_body + valid_body,
        valid_body + '],"x":[1',
        valid_body + '],"complete":true} junk',
        '1],"values":[' + valid_body,
        valid_body[:-2],
        valid_body.replace('"', "'"),
        valid_body.replace("[PII]", "\\u005bPII]"),
        json.dumps(json.loads(valid_body), indent=2) + "\n",
        json.dumps(
            {"results": {"transcripts": [], "items": [pii_item("1", "2", "SSN")]}}
        ),
        json.dumps({"results": {"transcripts": [None, {"transcript": "[PII]"}]}}),
        transcript_json(None, "[PII]"),
        transcript_json(None, ""),
        transcript_json([], "[PII]"),
        transcript_json([], " ".join(UTTERANCES)),
        transcript_json([], UTTERANCES[0]),
        transcript_json([word_item("[PII].")]),
        transcript_json([pii_item("1", "2", "SSN")], "no tag here"),
        transcript_json([None, pii_item("1", "2", "SSN")], "[PII]"),
        transcript_json([{}, pii_item("1", "2", "SSN")], "[PII]"),
        transcript_json([{"alternatives": [None]}, pii_item("1", "2", "SSN")], "[PII]"),
        transcript_json(
            [
                {"alternatives": []},
                {"alternatives": [{"content": "[PII]", "redactions": [None, {}]}]},
            ],
            "[PII]",
        ),
        *(
            transcript_json([lookalike, pii_item("1", "2", "SSN")], "[PII]")
            for lookalike in LOOKALIKE_ITEMS
        ),
        transcript_json(
            [json.dumps(word_item("escaped")), pii_item("1", "2", "SSN")], "[PII]"
        ).replace('\\"', "\\u0022"),
        transcript_json(
            [
                word_item('"quoted"'),
                word_item("back\\"),
                word_item("\\u0022"),
                pii_item("1", "2", "SSN"),
            ]
        ),
    ]
    files = [
        transcript_row(
            key, transcript_json(_items(rng)), rng.choice([70, 1500, 1501, 11600])
        )
        for key in KEYS[1:]
    ]
    files += [
        transcript_row(f"queue/{n}.wav", body)
        for n, body in enumerate(edge_case_bodies)
    ]
    nonstandard_key_files = [
        (
            "ivr/redacted-hot.wav.json",
            at(0),
            transcript_json([pii_item("2", "2.5", "NAME")]),
        ),
        ("ivr/hot.wav.json", at(9), "broken"),
        ("redacted-ivr/hot.wav.txt", at(0), valid_body),
        ("b/redacted-call-1.wav.json", at(70), valid_body),
        ("redacted-.JSON", at(0), valid_body),
    ]
    return [*files, transcript_row(HOT_KEY, valid_body), *nonstandard_key_files]


def _spoken_words(rng):
    rows = []
    for job_id, key in enumerate(
        rng.sample([*KEYS[:-2], *[HOT_KEY] * 20, *KEYS[30:40]], 94), start=-5
    ):
        contents = " ".join(rng.sample(UTTERANCES, rng.choice([1, 1, 2]))).split(" ")
        contents.insert(
            rng.randrange(len(contents)), rng.choice([None, "", "", " ", "um "])
        )
        for index, content in enumerate([None, ""] if job_id % 23 == 0 else contents):
            edge_case_times = [(None, 5), (9, None), (9, 5), (700, 700)]
            start, end = rng.choice(
                [(400 * index, 400 * index + 300)] * 30 + edge_case_times
            )
            confidence = rng.choice([None, float("nan"), 0.5, 0.25, rng.random()])
            pos = index + index // 6
            rows.append(
                (
                    job_id,
                    key,
                    pos,
                    start,
                    end,
                    content,
                    confidence,
                    at(rng.randrange(3)),
                )
            )
    # Build a chain of calls in which each shares one number with the next. Job IDs are shuffled.
    for chain_index, job_id in enumerate(rng.sample(range(1000, 1040), 40)):
        rows += [
            (job_id, HOT_KEY, pos, 0, 1, f"000-00-{chain_index + pos:04d}", 0.9, at(0))
            for pos in (0, 1)
        ]
    return rows


def _object_events(rng):
    def random_record():
        key = _random_key(rng)
        minutes = rng.choice([0, 15, 30, 45, 75, 90, 15.0001, 104.9999, 200, 3000])
        record = rng.choice(
            [
                upload_event(key, minutes, size=rng.choice([1, 2, None])),
                upload_event(
                    key,
                    minutes,
                    writer=rng.choice(
                        [None, "ROLE:redactor-function-1", "ROLE:REDACTOR-FUNCTION"]
                    ),
                ),
                upload_event(
                    key,
                    minutes,
                    name=rng.choice(
                        ["ObjectRemoved:Delete", "ObjectTagging:Put", None]
                    ),
                ),
                upload_event(
                    rng.choice(
                        [
                            "a/with+space%2Bplus%25.wav",
                            "%ff.wav",
                            "%+1.wav",
                            "%2.wav",
                            None,
                        ]
                    ),
                    minutes,
                ),
                upload_event(key, minutes, bucket=rng.choice(["other", None])),
                upload_event(
                    "ivr/redacted-hot.wav.json", minutes, bucket="transcriptions-bucket"
                ),
                *[transcript_event(key, minutes), upload_event(key, minutes)] * 2,
            ]
        )
        corruptions = [
            {"eventSource": "queue"},
            {"eventSource": None},
            {"eventTime": "2025-02-30T00:00:00Z"},
            {"s3": None},
        ]
        corruptions += [{"eventTime": "2025-03-09 01:00:00"}, {"userIdentity": None}]
        return (
            None
            if rng.random() < 0.02
            else {**record, **rng.choice(corruptions + [{}] * 40)}
        )

    bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"Records":[]}',
        '{"Records":null}',
        delivery_row(0, upload_event(HOT_KEY))[2][:-1],
    ]
    events = [(-1 - n, at(n), body) for n, body in enumerate(bodies)]
    for n in range(160):
        records = [random_record() for _ in range(rng.choice([1, 2, 6]))]
        events.append(
            delivery_row(n, *records, minutes=rng.choice([0, 75, 1400, 2900, 15000]))
        )
    return events


def _transcribe_requests(rng):
    key_lists = [
        None,
        [],
        [None, "", HOT_KEY, HOT_KEY],
        KEYS,
        *([_random_key(rng) for _ in range(5)] for _ in range(12)),
    ]
    languages = cycle([None, "", " ", "es-US", "EN-us"])
    return [
        (n, at(rng.choice([0, 75, 1400])), keys, next(languages))
        for n, keys in enumerate(key_lists)
    ]


def _mute_requests(rng):
    def random_interval():
        start = rng.randrange(0, 6000, 50) + rng.choice([0, 0, 1])
        return f"{start / 1000:.3f}", f"{(start + rng.choice([0, 50, 100])) / 1000:.3f}"

    interval_lists = [
        None,
        [],
        [None],
        [("2", "1")],
        [("0.0005", "0.00050")],
        [("1.0004", "1")],
        [("0", "999999999.9995")],
    ]
    interval_lists += [[("0", "1"), (bad_time, "5")] for bad_time in BAD_TIMES]
    requests = [("top.wav", intervals) for intervals in interval_lists] + [
        (None, None),
        (None, [random_interval()]),
        ("a/..", None),
    ]
    requests += [
        (key, [random_interval(), random_interval()])
        for key in [*KEYS, "a/..b.wav", *(_random_key(rng) for _ in range(90))]
    ]
    return [
        (n, at(rng.randrange(3)), key, intervals)
        for n, (key, intervals) in enumerate(requests)
    ]


def _delivery_attempts(rng):
    statuses = [200, 299, 199, 300, 500, 500, 503, None, None]
    channels = ["webhook", "chat", "chat", "pager"]

    def random_attempt(attempt_id):
        attempted_at = at(rng.randrange(60) * 50.01)
        key = f"redacted-{_random_key(rng)}.json"
        return (
            attempt_id,
            attempted_at,
            key,
            rng.choice(channels),
            rng.choice(statuses),
            None,
        )

    return [random_attempt(n) for n in range(260)]


def _job_reviews(rng):
    def random_span():
        first_pos = rng.randrange(8)
        return (
            first_pos,
            first_pos + rng.choice([0, 0, 1, 3, -1]),
            rng.choice(["NAME", "PIN"]),
        )

    edge_case_spans = [
        None,
        (None, 3, "PIN"),
        (0, 2, None),
        (0, 0, "NAME"),
        (0, 0, "NAME"),
        (90, 99, "SSN"),
    ]
    annotations = [
        None,
        [],
        *(
            [
                random_span(),
                random_span(),
                random_span(),
                *rng.sample(edge_case_spans, 3),
            ]
            for _ in range(110)
        ),
    ]
    return [
        (job_id, "en", job_id % 2 == 0, spans)
        for job_id, spans in enumerate(annotations, start=-5)
    ]


def _reviewed_calls():
    name_span = (11, 20, "NAME")
    truncated_span = (11, 14, "NAME")
    annotations = cycle(
        [
            [name_span, name_span],
            [truncated_span, None, (None, 3, "PIN"), (0, 2, "NICKNAME")],
            [],
            None,
        ]
    )
    sentiments = cycle(["POSITIVE", None, "NEGATIVE", "neutral"])
    return [
        (n, text, next(sentiments), n % 3 == 2, next(annotations))
        for n, text in enumerate([*UTTERANCES, None, "", " a  b "])
    ]
