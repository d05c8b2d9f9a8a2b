"""DataFrame transformations that do not depend on the system clock, paths or config files.

Most are lazy. Those that reuse an intermediate result checkpoint it when called.
"""
