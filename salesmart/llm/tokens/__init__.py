"""Text tokenization and compact storage of token ids."""

from salesmart.llm.tokens.pieces import decode_pieces, encode_pieces
from salesmart.llm.tokens.token_files import read_token_files, write_token_files
from salesmart.llm.tokens.vocabularies import tokenizer_file

__all__ = [
    "decode_pieces",
    "encode_pieces",
    "read_token_files",
    "tokenizer_file",
    "write_token_files",
]
