"""The pizza delivery service: orders, runners, recipes, ingredients and prices.

A *line* is one ordered pizza, and duplicate lines are separate pizzas. A *run* is an order assigned
to a runner. An order may have any number of either. Unless a function documents otherwise, a line
counts once for every delivered run of its order.
"""
