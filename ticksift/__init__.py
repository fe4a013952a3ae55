"""ticksift: collect stock-cashtag posts and score their authors, as Spark jobs.

The package turns a securities listing into cashtag search terms, matches the
terms against archived or streamed post records, flattens and validates the
records, merges them first-write-wins into a stored tweets table, keeps an
accounts table in step with the posting authors, and applies stored bot-score
responses to pending accounts.

Layout:

* ``functions`` - ``Column`` helpers (links, entity lists, time parsing, the
  retweet rule, the all-text export forms).
* ``sources``   - readers and writers: table folders, CSV ticker lists, JSON
  post feeds, JDBC, and the snapshot folders jobs write.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the collection and scoring
  jobs.
"""

__version__ = "0.1.0"
