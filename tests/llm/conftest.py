import pytest
from tokenizers import Tokenizer

from lawledger.llm.queries import BYTE_BPE_FILE
from lawledger.llm.tokens import TextTokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> TextTokenizer:
    return TextTokenizer.load(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
