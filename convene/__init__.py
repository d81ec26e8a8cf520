"""convene: Spark jobs for a community's member, ticket, survey, guest-list and event data.

The package is organised by layer:

* ``sources``   -- declared schemas, readers and writers of the raw exports;
* ``functions`` -- column expressions (date labels, title parsing, match keys, sheet times);
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks, one module per domain;
* ``plans``     -- the jobs: each reads the tables under a folder and returns a result;
* ``streaming`` -- Structured Streaming jobs that keep current tables up to date.
"""

__version__ = "0.1.0"
