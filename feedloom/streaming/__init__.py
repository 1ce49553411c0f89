"""Jobs that move data between topics, archives and tables.

A streaming job takes a session, its source and sink addresses and a
:class:`~feedloom.streaming.run.Run`, and returns the started ``StreamingQuery``.
When restarted with the same checkpoint, it resumes where it left off.
"""
