"""The analyses: each is a function from a :class:`~marketlens.schema.Tables` bundle to a lazy DataFrame.

Modules group them by subject: ``sales``, ``payments``, ``fulfilment``, ``products``,
``customers``, ``geography``, ``rfm``, ``summary``, ``approx``, ``learning`` and
``maintenance`` (tables that are built and kept up to date rather than reported).
"""
