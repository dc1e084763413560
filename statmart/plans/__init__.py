"""Plans: staging, warehouse and report queries composed from functions and operators."""
