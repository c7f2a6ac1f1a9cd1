import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from chartmill.llm import queries
from chartmill.llm.recipe import VOCABULARY_FILE
from chartmill.llm.token_counts import PieceCounter, Vocabulary, count_tokens
from tests.compare import LazyTables, collect_tuples
from tests.llm.brute_force import greedy_tokenise
from tests.llm.corpora import EDGE_CASE_ROWS, collect_and_check_rows, documents, words

VOCABULARY_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=4), max_size=12)


def expected_counts(text, vocabulary):
    piece_counts = [greedy_tokenise(word.encode(), vocabulary) for word in words(text)]
    return (
        len(piece_counts),
        sum(piece_counts) + piece_counts.count(0),
        piece_counts.count(0),
    )


@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=30),
)
def test_piece_counter_matches_word_piece_tokenizer(
    initial_pieces, continuation_pieces, input_words
):
    pieces = [
        "[UNK]",
        "a",
        "##a",
        "##b",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    counter = PieceCounter(Vocabulary.from_word_pieces(pieces))
    for word in input_words:
        assert counter.count(word.encode()) == sum(
            token.value != "[UNK]" for token in tokenizer.tokenize(word)
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []],
    ids=["odd rows", "only empty texts", "no rows"],
)
def test_counts_tokens_with_word_piece_vocabulary_file(spark, tmp_path, rows):
    (tmp_path / "pieces.txt").write_text(
        "w\nw1\n##1\n##2\n##12\nx\n##x\n##xxx\n😀\n", encoding="utf-8"
    )
    vocabulary = Vocabulary.from_file("pieces.txt", str(tmp_path))
    for row in collect_and_check_rows(
        count_tokens(
            documents(spark, rows).selectExpr("*", "'' AS n_words"), vocabulary
        ),
        rows,
    ):
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected_counts(
            row["text"], vocabulary
        )


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_published_vocabularies_tokenize_any_word(name):
    counter = PieceCounter(Vocabulary.from_file(name))
    assert counter.count(b"the") == 1 and counter.count("\x00\U0010ffff".encode()) > 1


def test_token_counts_job_on_generated_documents(spark, generated_dir):
    vocabulary = Vocabulary.from_file(VOCABULARY_FILE)
    document_rows = LazyTables(generated_dir)["documents"]
    assert sorted(collect_tuples(queries.token_counts(spark, generated_dir))) == sorted(
        (row["doc_id"], *expected_counts(row["text"], vocabulary))
        for row in document_rows
    )
