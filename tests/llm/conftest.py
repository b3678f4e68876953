import pytest
from tokenizers import Tokenizer

from stakebook.llm.jobs import load_corpus_vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that gets a document's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
