"""Small hand-checked graphs and their exact ranks after 1, 2 and 3 iterations."""

from fractions import Fraction as Q

# id -> (edges "A>B ...", declared N, {K: {node: rank}})
GOLDEN = {
    "ordinary": (
        "A>B A>C A>D B>A B>D C>A D>B D>C",
        4,
        {
            1: {"A": Q(3, 8), "B": Q(5, 24), "C": Q(5, 24), "D": Q(5, 24)},
            2: {"A": Q(5, 16), "B": Q(11, 48), "C": Q(11, 48), "D": Q(11, 48)},
            3: {"A": Q(11, 32), "B": Q(7, 32), "C": Q(7, 32), "D": Q(7, 32)},
        },
    ),
    "dangling_drains": (
        "A>B B>A B>C",
        3,
        {
            1: {"A": Q(1, 6), "B": Q(1, 3), "C": Q(1, 6)},
            2: {"A": Q(1, 6), "B": Q(1, 6), "C": Q(1, 6)},
            3: {"A": Q(1, 12), "B": Q(1, 6), "C": Q(1, 12)},
        },
    ),
    "root_adds_rank": (
        "A>B B>C C>B",
        3,
        {1: {"B": Q(2, 3), "C": Q(1, 3)}, 2: {"B": Q(2, 3), "C": Q(2, 3)}, 3: {"B": Q(1), "C": Q(2, 3)}},
    ),
    "loop_and_copy": (
        "A>A A>B A>B B>A",
        2,
        {
            1: {"A": Q(2, 3), "B": Q(1, 3)},
            2: {"A": Q(5, 9), "B": Q(4, 9)},
            3: {"A": Q(17, 27), "B": Q(10, 27)},
        },
    ),
    "declared_n_trusted": (
        "A>B B>A",
        10,
        {k: {"A": Q(1, 10), "B": Q(1, 10)} for k in (1, 2, 3)},
    ),
    "oscillation": (
        "A>B A>C B>A C>A",
        3,
        {
            1: {"A": Q(2, 3), "B": Q(1, 6), "C": Q(1, 6)},
            2: {"A": Q(1, 3), "B": Q(1, 3), "C": Q(1, 3)},
            3: {"A": Q(2, 3), "B": Q(1, 6), "C": Q(1, 6)},
        },
    ),
    "opaque_ids": (
        "1>01 01>10 10>2 2>A A>a a>1",
        6,
        {k: {n: Q(1, 6) for n in ["01", "1", "10", "2", "A", "a"]} for k in (1, 2, 3)},
    ),
    "everything": (
        "R>A A>A A>B A>B A>Z B>A B>Z",
        8,
        {
            1: {"A": Q(7, 32), "B": Q(1, 16), "Z": Q(3, 32)},
            2: {"A": Q(27, 128), "B": Q(7, 64), "Z": Q(11, 128)},
            3: {"A": Q(119, 512), "B": Q(27, 256), "Z": Q(55, 512)},
        },
    ),
}


def edge_list(spec: str) -> list[tuple[str, str]]:
    return [tuple(e.split(">")) for e in spec.split()]


def edges_frame(spark, spec: str):
    return spark.createDataFrame(edge_list(spec), "src STRING, dst STRING")
