from kneepoint.cli import main

main()
