from swipelens.cli import main

main()
