"""DataFrame -> DataFrame building blocks. Every function is lazy: it only
declares a plan, and Catalyst decides how to run it."""
