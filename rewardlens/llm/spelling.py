"""Group spelling variants under their frequent forms, using joins to traverse tries.

The tries are stored as an edge table ``(node, letter, child)``. The search *frontier* is a table of
states ``(word, position, node, edits)`` that is joined with the edges one level at a time.
A state either matches its word's next letter or uses its single edit to substitute or delete it.
States that reach the end of another word with the edit used identify neighbours at edit distance 1.

Two optimizations limit frontier size and trie depth. First, an insertion is a deletion from the
other word, and substitutions are tried in one direction only, so no pair is searched twice. Second,
a single edit falls within one short segment of a word. Words are therefore recursively halved into
segments, and each trie indexes one segment of the words that match everywhere else. This avoids the
high fan-out near the root of a single trie and bounds the depth regardless of word length.
Only built-in Spark functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from rewardlens.functions.text import column
from rewardlens.llm.corpus import select_id_and_text, materialize
from rewardlens.operators.forests import find_roots
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.stacking import union_by_name

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2
FORM_RATIO = 10
SEGMENT_LETTERS = 6

# Sentinel edge labels: the end-of-word marker and a wildcard that matches any letter.
_END, _ANY = "", "any"


def extract_words(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = 1,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``shortest`` letters, lowercasing A-Z.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Null and empty texts yield no words, and long texts
    are not truncated. Duplicate rows and rows with a null id are treated like any other. Other
    columns are ignored, regardless of name.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(shortest, 1)},}}"), 0
    )
    words = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", explode(matches).alias("word")
    )
    lowercased = translate("word", ascii_uppercase, ascii_lowercase)
    return words.withColumn(
        "word", when(col("word").rlike("[A-Z]"), lowercased).otherwise(col("word"))
    )


def find_spelling_variants(
    occurrences: DataFrame,
    *,
    word_col: str = "word",
    shortest: int = MIN_WORD_LENGTH,
    fewest_uses: int = MIN_WORD_COUNT,
    ratio: int = FORM_RATIO,
    stretch_letters: int = SEGMENT_LETTERS,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    The input has one row per word occurrence, as produced by ``extract_words``. Only words with at
    least ``shortest`` code points and ``fewest_uses`` occurrences are included. Two words are
    neighbours if their Levenshtein distance in code points is 1. A word's form is its most frequent
    neighbour (ties broken by code-point order), provided it is at least ``ratio`` times as frequent;
    otherwise ``form`` and ``form_n`` are null. The root is the last word in the chain of forms.

    Null words are ignored, duplicate rows count as additional occurrences, and long words are not
    truncated. Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    if ratio < 2 or stretch_letters < 1:
        raise ValueError(
            "the ratio must be at least 2, and a stretch must have a letter"
        )
    word = column(word_col).cast("string").alias("word")
    long_words = occurrences.select(word).filter(F.length("word") >= shortest)
    word_counts = (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= fewest_uses)
    )
    vocabulary = materialize(
        word_counts.withColumn("id", monotonically_increasing_id()),
        longest=zeroifnull(F.max(F.length("word"))),
    )
    segments = _build_trie_segments(
        vocabulary.rows, vocabulary.seen["longest"], shortest, stretch_letters
    )
    neighbours = _verify_pairs(_walk_tries(segments), vocabulary.rows)

    top_neighbour = F.min(
        struct((-col("other.n")).alias("rank"), "other.word", "other.n")
    )
    summary = neighbours.groupBy("id").agg(
        count("*").alias("n_near"), top_neighbour.alias("best")
    )
    form = when(col("best.n") >= ratio * col("n"), col("best"))
    words = lookup(vocabulary.rows, summary, ["id"]).select(
        "word",
        form["word"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["n"].alias("form_n"),
    )
    words = materialize(words).rows
    return lookup(
        words, _resolve_form_roots(words), ["form"], spread_by=["word"]
    ).select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_trie_segments(
    vocabulary: DataFrame, max_length: int, shortest: int, segment_letters: int
) -> DataFrame:
    """Split words into segments, returning the ``letters`` for each ``word`` id and ``trie``.

    A word searches the tries for its own length and, with ``surplus`` = 1, those for words one
    letter shorter. A trie's id is a hash of that length and the letters outside its segment.
    """
    letters = col("letters")
    surplus = col("surplus")
    length = F.length(letters) - surplus
    words = vocabulary.select(
        col("id").alias("word"),
        col("word").alias("letters"),
        explode(lit([0, 1])).alias("surplus"),
    )
    segments = words.filter(length >= shortest).withColumn("trie", xxhash64(length))

    def build_segment(side: str, segment: Column, context: Column) -> Column:
        trie_id = xxhash64("trie", lit(side), context)
        return struct(segment.alias("letters"), trie_id.alias("trie"))

    midpoint = shiftright(length, 1)
    halves = array(
        build_segment(
            "head",
            left(letters, midpoint + surplus),
            substr(letters, midpoint + surplus + 1),
        ),
        build_segment("tail", substr(letters, midpoint + 1), left(letters, midpoint)),
    )
    splits = when(length > segment_letters, halves).otherwise(
        array(struct(letters, "trie"))
    )
    while max_length > segment_letters:
        segments = segments.select("word", surplus, inline(splits))
        max_length = -(-max_length // 2)
    return segments


def _build_trie_edges(segments: DataFrame, level: int) -> DataFrame:
    """Build one level of edges: ``node``, ``letter``, ``child`` and the subtree's ``words`` count.

    A node id is a hash of its trie and prefix. An end-of-word edge points to that word's id.
    """
    letters = col("letters")
    child = when(
        F.length(letters) > level, _trie_node_id(left(letters, lit(level + 1)))
    )
    edges = segments.filter(
        (col("surplus") == 0) & (F.length(letters) >= level)
    ).select(
        _trie_node_id(left(letters, lit(level))).alias("node"),
        letters.substr(level + 1, 1).alias("letter"),
        child.otherwise(col("word")).alias("child"),
    )
    return edges.groupBy("node", "letter", "child").agg(count("*").alias("words"))


def _trie_node_id(prefix: Column) -> Column:
    return xxhash64("trie", prefix)


def _walk_tries(segments: DataFrame) -> DataFrame:
    """Traverse the tries to find candidate word id pairs (``low``, ``high``) one edit apart."""
    segments = materialize(
        segments, deepest=F.max(F.length("letters") - col("surplus"))
    )
    frontier = segments.rows.withColumns(
        {"position": lit(0), "node": _trie_node_id(lit("")), "edits": lit(0)}
    )
    terminal_states = []
    for level in range((segments.seen["deepest"] or 0) + 1):
        states = _advance_frontier(frontier, _build_trie_edges(segments.rows, level))
        states = materialize(
            states.withColumn("arrived", col("position") > F.length("letters"))
        ).rows
        terminal_states.append(states.filter("arrived"))
        frontier = states.filter("NOT arrived")
    pair_cols = least("word", "node").alias("low"), greatest("word", "node").alias(
        "high"
    )
    return union_by_name(terminal_states).select(*pair_cols).distinct()


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the frontier by one level, pruning states that can no longer reach a neighbour."""
    letters = col("letters")
    position = col("position")
    letter = col("letter")
    current_letter, next_letter = (
        letters.substr(position + offset, lit(1)) for offset in (1, 2)
    )
    edit_used = col("edits") == 1
    can_delete = col("surplus") == 1
    join_letters = (
        when(edit_used, array(current_letter))
        .when(can_delete, array_distinct(array(current_letter, next_letter)))
        .otherwise(array(lit(_ANY)))
    )
    transitions = join_evenly(
        frontier.withColumn("wanted", explode(join_letters)),
        edges.withColumn("wanted", explode(array(letter, lit(_ANY)))),
        ["node", "wanted"],
    )
    is_edit = letter != current_letter
    may_replace_later = (letter == current_letter) & (col("words") > 1)
    return transitions.filter(
        edit_used | can_delete | (letter < current_letter) | may_replace_later
    ).select(
        "word",
        "letters",
        "surplus",
        (position + 1 + (is_edit & can_delete).cast("int")).alias("position"),
        col("child").alias("node"),
        (col("edits") + is_edit.cast("int")).alias("edits"),
    )


def _verify_pairs(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each word ``id`` with each neighbour (``other``), dropping hash-collision false positives."""
    for side in ("low", "high"):
        entries = vocabulary.selectExpr(
            f"id AS {side}", f"struct(word, n) AS at_{side}"
        )
        pairs = join_evenly(pairs, entries, [side])
    verified = pairs.filter(levenshtein("at_low.word", "at_high.word", 1) == 1)
    return verified.selectExpr("stack(2, low, at_high, high, at_low) AS (id, other)")


def _resolve_form_roots(words: DataFrame) -> DataFrame:
    """Map each ``form`` to its ``root``. Chains are short, as counts grow geometrically along them."""
    forms = (
        words.filter("form IS NOT NULL").select(col("form").alias("word")).distinct()
    )
    parents = join_evenly(words, forms, ["word"], "semi").selectExpr(
        "word node", "form parent"
    )
    return find_roots(parents).select(col("node").alias("form"), "root")
