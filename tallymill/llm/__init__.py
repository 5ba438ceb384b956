"""Training data preparation for language models.

``warc`` and ``main_text`` extract text from a crawl. ``quality_rules``, ``site_quality`` and ``toxicity`` score it.
``near_duplicates``, ``jaccard``, ``repeats`` and ``decontamination`` detect duplicates and contamination, and
``search`` retrieves the documents most similar to a query. ``repair`` fixes malformed conversations, and ``mixing``
and ``chat`` mix and format the remaining data. ``queries`` runs each of them on a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
