"""Table builders and analytic queries composed from functions and operators."""
