"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from duebell.llm.bpe import decode_documents, encode_documents
from duebell.llm.documents import read_documents, tokenizer_file
from duebell.llm.exact_dedup import drop_exact_copies, find_exact_copies
from duebell.llm.language import (
    drop_unclear_language,
    identify_languages,
    train_language_model,
)
from duebell.llm.merkle import (
    changed_paragraphs,
    fingerprint_documents,
    likeness,
    merkle_tree,
)
from duebell.llm.packing import assemble_sequences, cut_documents, pack_pieces
from duebell.llm.personal_data import find_personal_data
from duebell.llm.secret_examples import starter_forest
from duebell.llm.secret_scan import (
    load_dictionary,
    mask_secrets,
    scan_secrets,
    train_secret_forest,
)
from duebell.llm.sharding import Shard, assign_shards, even_layout, write_shards
from duebell.llm.simhash import drop_near_copies, find_near_copies
from duebell.llm.stages import run_stages
from duebell.llm.token_counts import count_tokens, load_unigram_model

__all__ = [
    "Shard",
    "assemble_sequences",
    "assign_shards",
    "changed_paragraphs",
    "count_tokens",
    "cut_documents",
    "decode_documents",
    "drop_exact_copies",
    "drop_near_copies",
    "drop_unclear_language",
    "encode_documents",
    "even_layout",
    "find_exact_copies",
    "find_near_copies",
    "find_personal_data",
    "fingerprint_documents",
    "identify_languages",
    "likeness",
    "load_dictionary",
    "load_unigram_model",
    "mask_secrets",
    "merkle_tree",
    "pack_pieces",
    "read_documents",
    "run_stages",
    "scan_secrets",
    "starter_forest",
    "tokenizer_file",
    "train_language_model",
    "train_secret_forest",
    "write_shards",
]

# Pickle the UDF code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
