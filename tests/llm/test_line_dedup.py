import random

from rankloom.llm.line_dedup import repeated_lines


def test_one_occurrence_of_similar_lines_stays(spark):
    long = "the quick brown fox jumps over the lazy dog near the old river bank every single morning of the year"
    docs = spark.createDataFrame(
        [(2, f"{long}\nunique words here"), (1, f"{long.upper()}!\n\n{long}"), (3, None), (4, "other things")],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["line_no"]): r["kept"] for r in repeated_lines(docs).collect()}
    assert found == {
        (1, 0): True, (1, 1): True, (1, 2): False, (2, 0): False, (2, 1): True, (3, 0): True, (4, 0): True,
    }
    assert repeated_lines(docs.limit(0)).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, one in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, two in enumerate(b, 1):
            last, row[j] = row[j], min(last + (one != two), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def groups_by_all_pairs(lines):
    group = list(range(len(lines)))
    for i, one in enumerate(lines):
        for j, two in enumerate(lines[:i]):
            if group[i] != group[j] and 5 * edits(one, two) <= max(len(one), len(two)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_lines_with_changed_words_are_grouped_as_by_all_pairs(spark):
    """The lines are made up: random words, some of them replaced."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 8)))
    lines = ["la ra", "la ja", "read more here", "read more there", "今天天气很好我们去公园散步吧", "今天天气很好我们去公园跑步吧"]
    for size in (6, 12, 20, 20, 40):
        words = [word() for _ in range(size)]
        lines += [" ".join(words)]
        for changed in (1, size // 10, size // 3):
            places = draw.sample(range(size), changed)
            lines += [" ".join(word() if i in places else w for i, w in enumerate(words))]
    passage = " ".join(word() for _ in range(12))
    lines += [f"{passage} {' '.join(word() for _ in range(12))}" for _ in range(25)]
    lines += [line[:-9] + "some end" for line in lines[-3:]]
    copied = " ".join(word() for _ in range(20))
    lines += [f"{copied} {word()}" for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_lines(docs).collect()}
    expected = groups_by_all_pairs(lines)
    assert [found[i]["kept"] for i in range(len(lines))] == [group == i for i, group in enumerate(expected)]
    own = [found[i]["line_group"] for i in range(len(lines))]
    assert len(set(zip(own, expected))) == len(set(own)) == len(set(expected))
