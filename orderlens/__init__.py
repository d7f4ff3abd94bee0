"""orderlens: order, shipment and supplier analytics as PySpark DataFrame jobs.

Start with ``orderlens.jobs`` (one function per dataset, taking a Spark
session and a data folder) or ``orderlens.plans`` (the same datasets as
functions of a ``Tables`` bundle).  ``orderlens.session.build_session``
creates a session with the settings the plans expect.
"""

__version__ = "0.1.0"
