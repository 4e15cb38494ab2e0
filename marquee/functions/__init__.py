"""Column expressions: record rules, encoders, the seeded split and vector arithmetic.

Everything here builds JVM-side ``Column`` expressions, so jobs that use them stay inside
whole-stage code generation and never ship rows to Python.
"""
