"""The warehouse models, from staged trips to the revenue mart, and the jobs that build them."""
