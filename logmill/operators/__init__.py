"""DataFrame operators over raw, parsed and clean access logs.

Every operator takes and returns a ``DataFrame`` and chains with
``DataFrame.transform``; none triggers an action or changes session settings.
"""
