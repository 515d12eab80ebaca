import pytest
from tokenizers import Tokenizer

from firmfold.llm.tokens import default_vocabulary


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
