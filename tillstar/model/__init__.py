"""The retail model: cleaning rules, dimensions, facts and the views on them."""
