"""Preparation of text corpora for language-model training.

* :mod:`tidemark.llm.language_id` -- language of each word and text, for text that switches languages.
* :mod:`tidemark.llm.simhash_dedup` -- groups of near copies by SimHash.
* :mod:`tidemark.llm.fingerprints` -- weighted SimHash fingerprints and radius search.
* :mod:`tidemark.llm.suffix_dedup` -- removal of long byte strings that repeat.
* :mod:`tidemark.llm.substring_index` -- removal of word passages seen in an earlier document.
* :mod:`tidemark.llm.decontamination` -- documents that contain benchmark passages.
* :mod:`tidemark.llm.url_filter` -- judgement of page addresses.
* :mod:`tidemark.llm.warc` -- web archives: writing, and reading that survives damage.
* :mod:`tidemark.llm.mixing` -- how many copies of each document meet target weights of sources.
* :mod:`tidemark.llm.sharding` -- uniform shuffle into shards of exact sizes.
* :mod:`tidemark.llm.spelling` -- words with their likely misspellings.
* :mod:`tidemark.llm.manifest` -- hash trees that prove which documents a dataset holds.
* :mod:`tidemark.llm.quality` -- quality of texts, learned from labels.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors travel with the job, so the
# package has to be installed only where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
