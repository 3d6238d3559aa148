"""Small input tables that cover edge cases.

All names and lines are synthetic, and the malformed ones are intentional.
"""

import random

import pyarrow.parquet as pq

from pith.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    HIGHEST_ID,
    LOWEST_ID,
    MINUTES_PER_WEEK,
    arrow_table,
    clique,
    make_event,
    random_multigraph,
)

EDGE_CASE_NAMES = [
    *(None, "", " ", " padded\t", "007", "default", "null", "NULL", "#hash", "\0"),
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r",
        "\r\n",
        "\n",
    ),
    *(
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "ｚ",
        "🌱",
        "\N{BOM}mark",
        "next\x85",
        "long " * 2000,
    ),
]

DIRTY_LINES = [
    *(
        "",
        " ",
        ",",
        "7",
        "7,",
        "7,,",
        "7,,x",
        "+07,8,x",
        "-0,0",
        "1;2",
        "x,1",
        "1.5,2",
        "1e3,2",
    ),
    *(
        " 1, 2",
        "1,2 ",
        "1\t,2",
        "+,1",
        "--1,2",
        "３,1",
        "1\xa0,2",
        "1,2\x85",
        "0" * 30 + "5,6",
    ),
    *(
        '"1","2"',
        '" 1 ",2',
        '1,"a,b"',
        '1,"a""b",c',
        '1,""',
        '1,"open',
        '1,"a"b',
        '1,a"b',
    ),
    *(' "1",2', '1,2,"open', '"1', '1,"""', '1,"' + 'x""' * 5000 + '"'),
    *(f"{HIGHEST_ID},{LOWEST_ID}", f"{HIGHEST_ID + 1},1"),
]

RAW_K_VALUES = [
    None,
    "",
    "0",
    "-2",
    " 3",
    "3.0",
    "1",
    "+2",
    "03",
    "3",
    "4",
    "2147483647",
    "2147483648",
]

# Files that start with a byte-order mark. Each contains the edges (1, 2) and (3, 4).
BOM_EDGE_FILES = ["\ufeffsrc,dst\n1,2\n\ufeffsrc,dst\n3,4", "\ufeff1,2\n1,2\n3,4"]


def _number_lines(key, lines):
    """Prefix each line with ``key`` and a line number. Numbering starts below zero and has gaps."""
    return [(*key, 3 * i - 5, line) for i, line in enumerate(lines)]


def _make_export_tables(edges):
    distinct_edges = sorted({tuple(sorted(edge)) for edge in edges})
    edge_lines = [
        f"{dst},{src},extra" if src % 2 else f"{src:+05d},{dst},"
        for src, dst in distinct_edges
    ]
    names = [
        name for name in EDGE_CASE_NAMES if name and not {"\n", "\r"} & set(name)
    ] + [",x"]
    vertex_lines = [
        f"{vertex},{name}"
        for vertex, name in zip(brute_force.core(distinct_edges, 3), names)
    ]
    return {
        "vertex_lines": _number_lines(
            ["a b+c%20.csv"],
            ["id,name", *vertex_lines, "id,name", vertex_lines[0] + "z"],
        )
        + _number_lines(["_only-header.csv"], ["id,name"]),
        "edge_lines": _number_lines([""], ["1,1", *edge_lines[:20], "1,1"])
        + _number_lines(["é/[x]*=%25.csv"], ["", *edge_lines[20:50], ""])
        + _number_lines([".hidden +.csv"], ["src,dst", *edge_lines[50:]]),
    }


def _make_upload_tables():
    clique_lines = [
        f"{src},{dst}" for src, dst in clique(range(1, 5)) + clique(range(-9, -5))
    ]
    files_by_graph = {
        1: (
            ["id,name", "1,b", "1,a", "id,name"],
            ["src,dst", *clique_lines, "9,9", "4,20"],
        ),
        2: (["id,name", *DIRTY_LINES], ["src,dst", *DIRTY_LINES]),
        3: (["id,name"], ["src,dst", "1,2", "+2,01", "3,3", "3,3"]),
        4: ([], ["src,dst", *clique_lines]),
        5: (["id,name"], ["src,dst"]),
        6: (["1,a", "2,b"], ["1,2", "1,2", "2,1", "2,2"]),
    }
    requests = [
        (graph_id, k) for graph_id in [*files_by_graph, None, 99] for k in RAW_K_VALUES
    ]
    return {
        "upload_lines": [
            row
            for graph_id, graph_files in files_by_graph.items()
            for kind, lines in zip(("vertices", "edges"), graph_files)
            for row in _number_lines([graph_id, kind], lines)
        ],
        "run_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    }


def _make_events(rng, edges, vertex_ids):
    events = []
    hot_vertex_ids = [*vertex_ids[:8], 900, None]
    for i in range(260):
        src, dst = rng.choice(edges) if i % 3 == 0 else rng.choices(hot_vertex_ids, k=2)
        op = rng.choice(["add"] * 9 + ["remove"] * 3 + ["ADD", None])
        week = rng.choice([0, 1, 2, 4, 5])
        minute = rng.choice([0, 0, 500, MINUTES_PER_WEEK - 1330, MINUTES_PER_WEEK - 1])
        event_id = rng.getrandbits(40)
        delay = rng.choice([0, 60, 61, 4000])
        events.append(
            make_event(event_id, op, src, dst, week * MINUTES_PER_WEEK + minute, delay)
        )
    return events + events[:30]


def make_edge_case_tables():
    """Return edge-case rows for every table in ``SCHEMAS``, keyed by table name."""
    rng = random.Random(7)
    edges = random_multigraph(seed=7, n_edges=70)
    vertex_ids = list(brute_force.degrees(edges))
    candidate_ids = [*vertex_ids, None, 901, 999]
    relations = ["friend"] * 4 + ["message"] * 4 + ["Friend", "", None]
    brands = ["A"] * 3 + ["a", None]
    vertex_rows = [
        *zip(vertex_ids, EDGE_CASE_NAMES),
        *zip(vertex_ids[-9:] * 2, EDGE_CASE_NAMES),
    ]
    return {
        **_make_export_tables(edges),
        **_make_upload_tables(),
        "graph_edges": [(*edge, rng.choice(relations)) for edge in edges],
        "graph_vertices": [*vertex_rows, (901, None), (901, None)],
        "edge_events": _make_events(rng, edges, vertex_ids),
        "vertex_lists": [
            (name, vertex)
            for name, size in {
                "active": 40,
                "blocked": 4,
                "anchor": 4,
                "watch": 8,
            }.items()
            for vertex in [*rng.choices(candidate_ids, k=size), None, 999]
        ]
        + [
            ("anchor", 204),
            ("anchor", 600),
            ("watch", 901),
            ("watch", 500),
            ("Active", 300),
        ],
        "group_members": [
            (g, v) for g in vertex_ids[:5] for v in rng.choices(candidate_ids, k=45)
        ]
        + [(1000, vertex) for vertex in range(300, 305)]
        + [(1001, None)],
        "vertex_labels": [
            (v, rng.choice([0, 0, 1, None]), v % 4 == 0) for v in [*vertex_ids, 999]
        ],
        "part": [
            (p, rng.choice(EDGE_CASE_NAMES[:4]), rng.choice(brands)) for p in range(40)
        ],
        "lineitem": [
            (rng.randrange(25), rng.choice([*range(42), None])) for _ in range(110)
        ],
    }


def write_tables(output_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return output_dir
